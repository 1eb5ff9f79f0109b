"""Pairwise Pearson correlation, computed over the rows where both columns are non-null.

MLlib's correlation matrix does not support pairwise deletion of nulls, and one SQL aggregate per pair is too wide for
code generation. Each partition is therefore reduced to partial sums per pair with NumPy, and Spark merges them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.operators.columns import cast_columns, project
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Per column pair: the values of the first complete row (the origin), and sums over all complete rows relative to it.
# Shifting preserves precision for columns far from zero, and makes the sums of a constant column exactly zero.
_SUMS = ("origin_a", "origin_b", "n", "a", "b", "aa", "bb", "ab")
_SUMS_SCHEMA = "column_a string, column_b string, " + ", ".join(
    f"{name} double" for name in _SUMS
)


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_a, column_b (in name order), n_rows and correlation for each pair of columns.

    Only rows where both columns are non-null are used, and pairs with no such rows are omitted. The correlation is
    null if either column is constant over those rows.
    """
    numeric_df = cast_columns(
        project(df, *sorted(columns)), dict.fromkeys(columns, "double")
    )
    partials_df = numeric_df.mapInPandas(_compute_partition_sums, _SUMS_SCHEMA)

    pair_window = Window.partitionBy("column_a", "column_b")
    n = F.col("n")
    for side in "ab":
        origin = F.col(f"origin_{side}")
        mean = F.col("mean")
        partials_df = partials_df.withColumn(
            "mean", origin - F.min(origin).over(pair_window) + F.col(side) / n
        )
        partials_df = partials_df.withColumn(
            f"shift_{side}",
            mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window),
        )

    def compute_comoment(left: str, right: str) -> Column:
        partition_comoment = F.col(left + right) - F.col(left) * F.col(right) / n
        return F.sum(
            partition_comoment + n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    coefficient = F.try_divide(
        compute_comoment("a", "b"),
        F.sqrt(compute_comoment("a", "a") * compute_comoment("b", "b")),
    )
    return partials_df.groupBy("column_a", "column_b").agg(
        F.sum(n).cast("long").alias("n_rows"), coefficient.alias("correlation")
    )


def _compute_partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    origins, sums = {}, {}
    for batch in batches:
        values = {
            name: np.ascontiguousarray(batch[name], float) for name in batch.columns
        }
        non_null_masks = {name: ~np.isnan(column) for name, column in values.items()}
        for pair in combinations(values, 2):
            complete_indices = np.flatnonzero(
                non_null_masks[pair[0]] & non_null_masks[pair[1]]
            )
            if complete_indices.size:
                origin = origins.setdefault(
                    pair, [values[name][complete_indices[0]] for name in pair]
                )
                a, b = (
                    values[name].take(complete_indices) - offset
                    for name, offset in zip(pair, origin)
                )
                sums[pair] = sums.get(pair, 0) + np.array(
                    [a.size, a.sum(), b.sum(), a @ a, b @ b, a @ b]
                )
    if sums:
        rows = [(*pair, *origins[pair], *sums[pair]) for pair in sums]
        yield pd.DataFrame(rows, columns=["column_a", "column_b", *_SUMS])
