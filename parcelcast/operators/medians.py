"""Exact lower medians (ascending rank ``ceil(n / 2)``) for groups of any size.

Spark's exact percentiles buffer a group's values in one task. This module first counts rows per value bucket to
find the bucket containing the median and the median's rank within it, so only that bucket has to be sorted.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.limits import rows_per_task
from parcelcast.operators.buckets import compute_bucket_edges, with_bucket
from parcelcast.operators.joins import Lookup

# Spark's built-in percentile needs fewer jobs but cannot spill, so it is only used when the total row count is
# within this fraction of the per-task row limit.
_DIRECT_SHARE = 0.2

_BUCKET = "_bucket"
_RANK = "_rank"
_EPOCH = dt.date(1970, 1, 1)


def lower_medians(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``by`` columns and ``median`` of each group with non-null values. Scans ``df`` more than once."""
    values_df = df.select(*by, F.col(column).cast("double").alias("median")).dropna(
        subset="median"
    )
    if values_df.count() <= _DIRECT_SHARE * rows_per_task(df):
        return values_df.groupBy(*by).agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY median)").alias(
                "median"
            )
        )

    bucketed_df = _with_value_bucket(values_df)
    median_buckets_df = _find_row_at_rank(
        _median_rank(by), bucketed_df.groupBy(*by, _BUCKET).count(), by, _BUCKET
    )
    candidates_df = (
        Lookup(median_buckets_df, [*by, _BUCKET])
        .attach(bucketed_df)
        .dropna(subset=_RANK)
    )
    return _value_at_rank(candidates_df, by)


def lower_median(df: DataFrame, column: str) -> float | None:
    """Return the lower median of an entire column, or None if it has no non-null values."""
    return lower_medians(df, column).first()["median"]


def lower_medians_before(
    df: DataFrame,
    column: str,
    date_column: str,
    cutoffs: Sequence[dt.date],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``median`` over the rows dated before each ``cutoff``, where such rows exist.

    The date ranges overlap, but only the bucket counts and the bucket containing each median are replicated
    per cutoff. Scans ``df`` more than once.
    """
    cutoffs = sorted(set(cutoffs))
    values_df = df.select(
        *by, date_column, F.col(column).cast("double").alias("median")
    ).dropna(subset=[date_column, "median"])
    # A row contributes to the cutoff at index _since and to all later cutoffs.
    cutoff_days = [(cutoff - _EPOCH).days for cutoff in cutoffs]
    first_cutoff_index = F.col("_since")
    history_df = with_bucket(
        values_df, "_since", F.unix_date(date_column), cutoff_days
    ).filter(first_cutoff_index < len(cutoffs))
    bucketed_df = _with_value_bucket(history_df)

    cutoff_window = Window.partitionBy(*by, _BUCKET).orderBy(first_cutoff_index)
    counts_df = (
        bucketed_df.groupBy(*by, _BUCKET, first_cutoff_index)
        .count()
        .withColumns(
            {
                "_until": F.lead(first_cutoff_index, 1, len(cutoffs)).over(
                    cutoff_window
                ),
                "count": F.sum("count").over(cutoff_window),
            }
        )
        .select(
            *by,
            _BUCKET,
            "count",
            F.explode(F.sequence(first_cutoff_index, F.col("_until") - 1)).alias(
                "_cutoff"
            )
        )
    )
    group_keys = [*by, "_cutoff"]
    median_buckets_df = _find_row_at_rank(
        _median_rank(group_keys), counts_df, group_keys, _BUCKET
    )
    candidates_df = (
        Lookup(median_buckets_df, [*by, _BUCKET])
        .attach(bucketed_df)
        .filter(first_cutoff_index <= F.col("_cutoff"))
    )
    cutoff_date = F.date_from_unix_date(
        F.get(F.lit(cutoff_days).cast("array<int>"), "_cutoff")
    )
    return _value_at_rank(candidates_df, group_keys).select(
        *by, cutoff_date.alias("cutoff"), "median"
    )


def _with_value_bucket(values_df: DataFrame) -> DataFrame:
    return with_bucket(
        values_df, _BUCKET, F.col("median"), compute_bucket_edges(values_df, "median")
    )


def _median_rank(by: Sequence[str]) -> Column:
    return F.shiftright(F.sum("count").over(Window.partitionBy(*by)) + 1, 1)


def _find_row_at_rank(
    rank: Column, counts_df: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Return each group's first row whose cumulative count reaches ``rank``, with the rank relative to that row."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    relative_rank = rank - (F.sum("count").over(cumulative_window) - F.col("count"))
    return (
        counts_df.withColumn(_RANK, relative_rank)
        .filter(F.col(_RANK).between(1, F.col("count")))
        .drop("count")
    )


def _value_at_rank(candidates_df: DataFrame, by: Sequence[str]) -> DataFrame:
    bucket_keys = [*by, _BUCKET]
    counts_df = candidates_df.groupBy(*bucket_keys, _RANK, "median").count()
    return _find_row_at_rank(F.col(_RANK), counts_df, bucket_keys, "median").select(
        *by, "median"
    )
