"""Column expressions over the words of a text. They run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    An expression that is used inside an array lambda would otherwise be computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_hashes(items: Column, width: int) -> Column:
    """A 64-bit hash for each window of ``width`` consecutive items. A shorter array is one window."""

    def hash_all(bound: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(bound) - width, F.lit(0)))
        return F.transform(
            starts,
            lambda at: F.xxhash64(*(F.get(bound, at + step) for step in range(width))),
        )

    return let(items, hash_all)
