"""Diagnostics for numeric columns: imputation error and distribution drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.limits import rows_per_task
from parcelcast.operators.joins import attach_statistics
from parcelcast.operators.ordered import row_position, running_totals, with_neighbours
from parcelcast.operators.reshape import union_batches
from parcelcast.workspace import materialize_to_parquet

FILL_METHODS = ("zero", "mean", "mode", "forward", "interpolated")

_SPANS_PER_TASK = 4


def leave_one_out_fill_errors(
    df: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n_tested`` and a ``mae_<method>`` for each of ``FILL_METHODS``, per group and column_name.

    Each non-null value between two other non-null values is held out in turn and imputed. No refitting is needed:
    the leave-one-out mean and mode are derived from the sum and the two most frequent values. Columns with no such
    value are omitted.
    """
    keys, value = [*by, "column_name"], F.col("value")
    indexed_df = materialize_to_parquet(
        row_position(df.select(*by, order_by, *columns), order_by, by).drop(order_by)
    )

    counts_df = materialize_to_parquet(
        _unpivot_known_values(indexed_df, columns, by).groupBy(*keys, "value").count()
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("count"), "value")
    )
    top_two_exprs = {
        f"{prefix}_{field}": F.max(F.when(F.col("rank") == position, F.col(field)))
        for position, prefix in enumerate(("mode", "second"), start=1)
        for field in ("value", "count")
    }
    ranked_df = counts_df.withColumn("rank", rank).filter("rank <= 2")
    modes_df = ranked_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in top_two_exprs.items())
    )
    # Sum deviations from the mode to preserve precision for columns far from zero.
    deviation = value - F.col("mode_value")
    sum_exprs = F.sum(deviation * F.col("count")).alias("total_excess"), F.sum(
        "count"
    ).alias("n_known")
    stats_df = (
        attach_statistics(counts_df, modes_df, keys)
        .groupBy(*keys, *top_two_exprs)
        .agg(*sum_exprs)
    )

    # Repartition by row span before unpivoting to avoid shuffling a separate key with every value.
    rows_per_span = max(1, rows_per_task(df) // len(columns))
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        indexed_df.count() // (_SPANS_PER_TASK * rows_per_span),
    )
    repartitioned_df = indexed_df.repartition(
        n_partitions, *by, F.floor(F.col("row_pos") / rows_per_span)
    )
    non_null_df = _unpivot_known_values(repartitioned_df, columns, [*by, "row_pos"])
    neighbours_df = with_neighbours(
        non_null_df, F.struct("row_pos", "value"), "row_pos", keys, rows_per_span
    )
    holdout_df = attach_statistics(
        neighbours_df.dropna(subset=["previous", "following"]), stats_df, keys
    )
    previous = F.col("previous")
    following = F.col("following")
    changes_mode = F.expr(
        "value = mode_value AND mode_count - 1 < second_count + int(second_value < mode_value)"
    )
    interpolation_weight = (F.col("row_pos") - previous.row_pos) / (
        following.row_pos - previous.row_pos
    )
    errors = (
        value,
        deviation - (F.col("total_excess") - deviation) / (F.col("n_known") - 1),
        F.when(changes_mode, value - F.col("second_value")).otherwise(deviation),
        value - previous.value,
        value
        - previous.value
        - (following.value - previous.value) * interpolation_weight,
    )
    mae_exprs = (
        F.avg(F.abs(error)).alias(f"mae_{method}")
        for method, error in zip(FILL_METHODS, errors, strict=True)
    )
    return holdout_df.groupBy(*keys).agg(F.count("*").alias("n_tested"), *mae_exprs)


def distribution_distances(
    baseline_df: DataFrame,
    other_dfs: Mapping[int | str, DataFrame],
    columns: Sequence[str],
    tag_col: str,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` from the baseline for each other DataFrame and column_name.

    ``tag_col`` holds each DataFrame's key in ``other_dfs``. ``n_baseline`` and ``n_other`` count the non-null values,
    and the distance is null if either is zero. Rows are aggregated to value counts before sorting.
    """
    dfs = [df.select(*columns) for df in (baseline_df, *other_dfs.values())]
    sides = range(len(dfs))
    unpivoted_df = union_batches(dict(enumerate(dfs)), "side").unpivot(
        "side", list(columns), "column_name", "value"
    )
    by_value = unpivoted_df.dropna(subset="value").groupBy("column_name", "value")
    counts_df = materialize_to_parquet(
        by_value.agg(
            *(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in sides)
        )
    )

    column_names_df = baseline_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    total_exprs = [
        F.coalesce(F.sum(f"n_{side}"), F.lit(0)).alias(f"all_{side}") for side in sides
    ]
    cumulative_df = running_totals(
        counts_df,
        {f"so_far_{side}": f"n_{side}" for side in sides},
        "value",
        ["column_name"],
    )
    ecdfs = [F.try_divide(f"so_far_{side}", f"all_{side}") for side in sides]
    result_structs = [
        F.struct(
            F.lit(name).alias(tag_col),
            total_exprs[0].alias("n_baseline"),
            total_exprs[side].alias("n_other"),
            F.max(F.abs(ecdfs[side] - ecdfs[0])).alias("distance"),
        )
        for side, name in enumerate(other_dfs, start=1)
    ]
    return (
        attach_statistics(
            cumulative_df,
            counts_df.groupBy("column_name").agg(*total_exprs),
            ["column_name"],
        )
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(F.array(*result_structs).alias("results"))
        .select("column_name", F.inline("results"))
    )


def _unpivot_known_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null ``value`` with its column_name. Unlike ``unpivot``, this preserves partitioning."""
    exploded_df = df.select(
        *id_cols, F.posexplode(F.array(*columns)).alias("_place", "value")
    ).dropna(subset="value")
    return exploded_df.select(
        *id_cols, F.lit(list(columns))[F.col("_place")].alias("column_name"), "value"
    )
