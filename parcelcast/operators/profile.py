"""Profiling for wide tables. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.reshape import (
    CELL_SLOTS,
    aggregate_columns,
    unpivot_cells,
    union_batches,
)

# An HLL sketch with 2^14 registers takes 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14

# SQL template that casts any value to a string, normalizing floating-point -0.0 to 0.0.
_AS_TEXT = "IF(typeof({value}) != 'string' AND CAST({value} AS string) = '-0.0', '0.0', CAST({value} AS string))"


def table_shape(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return n_rows, n_columns and n_keys (the exact count of distinct non-null keys) per table_name."""
    shapes = {
        name: table.groupBy(key)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
            F.count(key).alias("n_keys"),
        )
        for name, table in tables.items()
    }
    return union_batches(shapes, "table_name")


def content_digest(df: DataFrame) -> str:
    """Return a checksum of the table's contents that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return n_rows, n_missing and missing_fraction per column_name."""
    counts = aggregate_columns(
        df,
        columns,
        {"n_rows": "count(*)", "n_missing": "count(*) - count({column})"},
        by,
    )
    return counts.withColumn("missing_fraction", F.try_divide("n_missing", "n_rows"))


def value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return n_rows, n_missing, and the ``lowest`` and ``highest`` values as strings per column_name.

    These are enough to detect a constant column and, unlike distinct counts, can be merged.
    """
    aggregates = {
        "n_rows": "count(*)",
        "n_missing": "count(*) - count({column})",
        "lowest": _AS_TEXT.format(value="min({column})"),
        "highest": _AS_TEXT.format(value="max({column})"),
    }
    return aggregate_columns(df, columns, aggregates)


def combine_value_ranges(ranges: DataFrame) -> DataFrame:
    """Merge unioned :func:`value_ranges` results. The string bounds are equal only if all values were equal."""
    return ranges.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.min(F.least("lowest", "highest")).alias("lowest"),
        F.max(F.greatest("lowest", "highest")).alias("highest"),
    )


def has_one_value() -> Column:
    """Return a predicate on :func:`value_ranges` output for columns with exactly one distinct non-null value."""
    return F.coalesce(F.col("lowest") == F.col("highest"), F.lit(False))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each value per column, including null, in the layout of :func:`unpivot_cells`."""
    return (
        unpivot_cells(df, columns, by).groupBy(*by, "column_name", *CELL_SLOTS).count()
    )


def exact_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return n_rows, n_missing, missing_fraction and exact n_distinct and n_distinct_with_null per column_name.

    Avoids multiple ``count_distinct`` calls in one aggregation, which would copy each full-width row per column.
    """
    is_non_null = _has_non_null_value()
    profile = (
        value_counts(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_non_null, 0).otherwise(F.col("count"))).alias("n_missing"),
            F.count_if(is_non_null).alias("n_distinct"),
            F.count("*").alias("n_distinct_with_null"),
        )
    )
    if not by:
        profile = _add_zero_counts_if_empty(profile, columns)
    return profile.withColumn("missing_fraction", F.try_divide("n_missing", "n_rows"))


def approx_distinct_profile(
    df: DataFrame, columns: Sequence[str], scope_column: str
) -> DataFrame:
    """Return the exact n_known and estimated approx_distinct per scope and column_name.

    Each value of ``scope_column`` is a scope. An extra ``all`` scope merges their sketches to avoid a second scan.
    """
    sketch_sql = f"hll_sketch_agg(IF({{column}} IS NULL, NULL, xxhash64({{column}})), {_SKETCH_BITS})"
    sketches = aggregate_columns(
        df,
        columns,
        {"n_known": "count({column})", "sketch": sketch_sql},
        [scope_column],
    )
    return (
        sketches.withColumn(
            "scope",
            F.explode(F.array(F.col(scope_column).cast("string"), F.lit("all"))),
        )
        .groupBy("scope", "column_name")
        .agg(
            F.sum("n_known").alias("n_known"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_quantile_profile(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 5_000,
) -> DataFrame:
    """Return n_known and ``quantile`` per column_name and pct, with a rank error of about n_known / accuracy."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles_sql = (
        f"percentile_approx(CAST({{column}} AS double), array({fractions}), {accuracy})"
    )
    profile = aggregate_columns(
        df, columns, {"n_known": "count({column})", "quantiles": quantiles_sql}, by
    )
    return profile.select(
        "*", F.posexplode(F.lit(list(percents))).alias("_place", "pct")
    ).select(
        *by,
        "column_name",
        "pct",
        "n_known",
        F.get("quantiles", "_place").alias("quantile"),
    )


def narrowing_loss(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Measure how many values in each double column would change or collide if downcast to a 32-bit float."""
    value, count = F.col("number"), F.col("count")
    float_value = value.cast("float")
    error = F.abs(value - float_value.cast("double"))
    stats_by_float_value = (
        value_counts(df, columns, by)
        .groupBy(*by, "column_name", float_value.alias("_narrow"))
        .agg(
            F.sum(F.when(value.isNotNull(), count).otherwise(0)).alias("n_known"),
            F.sum(F.when(error > 0, count).otherwise(0)).alias("n_changed"),
            F.max(error).alias("max_abs_error"),
            F.count(value).alias("distinct_before"),
        )
    )
    return stats_by_float_value.groupBy(*by, "column_name").agg(
        F.sum("n_known").alias("n_known"),
        F.sum("n_changed").alias("n_changed"),
        F.max("max_abs_error").alias("max_abs_error"),
        F.sum("distinct_before").alias("distinct_before"),
        F.count("_narrow").alias("distinct_after"),
    )


def unseen_levels(
    scoring_df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the categorical levels in ``scoring_df`` that are missing from ``reference_df``.

    Returns n_levels, n_unseen_levels and n_unseen_rows per column_name. Null counts as a level.
    Both sides are reduced to one row per level before the join.
    """
    level = F.struct("column_name", *CELL_SLOTS).alias("level")
    reference_levels = (
        unpivot_cells(reference_df, columns)
        .distinct()
        .select(level, F.lit(True).alias("seen"))
    )
    is_unseen = F.isnull("seen")
    report = (
        value_counts(scoring_df, columns)
        .select(level, "count")
        .join(reference_levels, "level", "left")
        .groupBy("level.column_name")
        .agg(
            F.count("*").alias("n_levels"),
            F.count_if(is_unseen).alias("n_unseen_levels"),
            F.sum(F.when(is_unseen, F.col("count")).otherwise(0)).alias(
                "n_unseen_rows"
            ),
        )
    )
    return _add_zero_counts_if_empty(report, columns)


def _has_non_null_value() -> Column:
    return F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in CELL_SLOTS))


def _add_zero_counts_if_empty(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of zero counts for each column when the profiled table is empty."""
    names = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return names.join(counts, "column_name", "left").fillna(0)
