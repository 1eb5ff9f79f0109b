"""Deterministic sampling and fold assignment by row key, independent of storage layout and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key_cols: Sequence[str], seed: int) -> Column:
    """Hash keys to [0, 1) using the first 32 bits of the MD5 of ``seed:key:...``, reproducible in any engine."""
    digest = F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[F.col(key).cast("string") for key in key_cols]
        )
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(1 << 32)


def assign_fold(key_col: Column | str, n_folds: int) -> Column:
    """Return the zero-based fold index for an integer key. Null keys are assigned to fold 0."""
    return F.coalesce(F.pmod(key_col, F.lit(n_folds)).cast("int"), F.lit(0))
