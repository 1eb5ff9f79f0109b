"""Null imputation strategies that do not depend on row order."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from parcelcast.operators.columns import columns_of_type
from parcelcast.operators.joins import attach_statistics


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since Spark treats NaN as a non-null value."""
    float_columns = columns_of_type(df.schema, DoubleType, FloatType)
    return df.replace(math.nan, None, subset=float_columns) if float_columns else df


def fill_constant(df: DataFrame, values: Mapping[str, float | str | bool]) -> DataFrame:
    """Fill nulls with the constant given for each column in ``values``."""
    return df.fillna(dict(values)) if values else df


def fill_sentinel(
    df: DataFrame, columns: Sequence[str], sentinel: int = -999
) -> DataFrame:
    """Fill nulls in numeric, boolean and string columns with an out-of-range sentinel.

    Booleans are cast to int so they can hold it, string columns get its string form, and dates are unchanged.
    """
    boolean_columns = set(columns_of_type(df.schema, BooleanType)).intersection(columns)
    cast_df = df.withColumns(
        {name: F.col(name).cast("int") for name in boolean_columns}
    )
    return cast_df.fillna(sentinel, list(columns)).fillna(str(sentinel), list(columns))


def fill_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in each column with its group mean. The columns are cast to double."""
    return fill_donor_mean(df, {name: name for name in columns}, by)


def fill_donor_mean(
    df: DataFrame, donors: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in each column in ``donors`` with the group mean of its donor column.

    All means are computed in one pass, before any filling. Nulls remain if the donor is all null in the group.
    """
    if not donors:
        return df
    mean_columns = {donor: f"_mean_{donor}" for donor in donors.values()}
    means_df = df.groupBy(*by).agg(
        *[F.avg(donor).alias(name) for donor, name in mean_columns.items()]
    )
    fill_exprs = {
        name: F.coalesce(F.col(name).cast("double"), mean_columns[donor])
        for name, donor in donors.items()
    }
    return (
        attach_statistics(df, means_df, by)
        .withColumns(fill_exprs)
        .drop(*mean_columns.values())
    )


def fill_mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the group mode, breaking ties by the lowest value.

    Counting per value first keeps the work distributed; Spark's ``mode`` holds a group's values in one map.
    """
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(*by, column)
        .agg(F.count("*").alias("_count"))
    )
    modes_df = counts_df.groupBy(*by).agg(
        F.min(F.struct(-F.col("_count"), column))[column].alias("_mode")
    )
    return (
        attach_statistics(df, modes_df, by)
        .withColumn(column, F.coalesce(column, "_mode"))
        .drop("_mode")
    )


def fill_regression(
    df: DataFrame, target: str, predictor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in ``target`` using a per-group least-squares linear regression on ``predictor``.

    Nulls remain where the predictor is null or the complete rows have fewer than two distinct predictor values.
    """
    complete_df = df.filter(F.isnotnull(target) & F.isnotnull(predictor))
    coefficients_df = complete_df.groupBy(*by).agg(
        F.when(
            F.min(predictor) < F.max(predictor), F.regr_slope(target, predictor)
        ).alias("_slope"),
        F.regr_intercept(target, predictor).alias("_intercept"),
    )
    prediction = F.col("_intercept") + F.col("_slope") * F.col(predictor)
    filled_df = attach_statistics(df, coefficients_df, by).withColumn(
        target, F.coalesce(F.col(target).cast("double"), prediction)
    )
    return filled_df.drop("_slope", "_intercept")
