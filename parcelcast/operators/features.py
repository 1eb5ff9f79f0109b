"""Derived features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from parcelcast.functions.arithmetic import ratio, relative_deviation
from parcelcast.functions.dates import date_parts
from parcelcast.operators.columns import columns_of_type
from parcelcast.operators.joins import attach_statistics


def add_ratio_features(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add one ratio column per (numerator, denominator) pair; null if either is null or the denominator is zero."""
    return df.withColumns({name: ratio(*operands) for name, operands in ratios.items()})


def sum_features(df: DataFrame, sums: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add one sum column per pair of input columns; null if either is null."""
    return df.withColumns(
        {name: F.col(left) + F.col(right) for name, (left, right) in sums.items()}
    )


def age_feature(df: DataFrame, name: str, year: str, as_of_year: int) -> DataFrame:
    """Add the number of years from the ``year`` column to ``as_of_year``."""
    return df.withColumn(name, as_of_year - F.col(year))


def expand_date_features(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Replace a date column with its year, month, day of month and quarter."""
    return df.withColumns(date_parts(column, prefix)).drop(column)


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert boolean columns to 1 for true and 0 for false or null."""
    return df.withColumns(
        {name: F.when(F.col(name), 1).otherwise(0) for name in columns}
    )


def rescale(df: DataFrame, divisors: Mapping[str, float]) -> DataFrame:
    """Divide columns by constants, preserving the type of 32-bit float columns."""
    float32_columns = columns_of_type(df.schema, FloatType)
    return df.withColumns(
        {
            name: (F.col(name) / divisor).cast(
                "float" if name in float32_columns else "double"
            )
            for name, divisor in divisors.items()
        }
    )


def compute_group_mean(
    df: DataFrame, key: str, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean of the non-null values of ``column`` per ``key``. Rows with a null key are excluded."""
    return df.filter(F.isnotnull(key)).groupBy(*by, key).agg(F.avg(column).alias(name))


def add_group_deviation(
    df: DataFrame,
    key: str,
    column: str,
    *,
    mean: str,
    deviation: str,
    by: Sequence[str] = ()
) -> DataFrame:
    """Add the mean of ``column`` per ``key``, and each row's relative deviation from that mean.

    Uses an aggregate and a join because a window would shuffle a large group into a single task.
    """
    with_mean_df = attach_statistics(
        df, compute_group_mean(df, key, column, mean, by), [*by, key]
    )
    return with_mean_df.withColumn(
        deviation, relative_deviation(F.col(column), F.col(mean))
    )
