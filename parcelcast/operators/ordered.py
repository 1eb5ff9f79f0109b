"""Order-dependent operations: row numbering, forward fill, interpolation, running totals and null runs.

A window over an entire group would process that group in a single task. Rows are instead split into *spans*:
short ranges of the sort key within one group. Each span is its own window partition, and values needed from
preceding or following spans come from a summary table with one row per span.

Throughout this module, ``order_by`` names a non-null numeric column that is unique within each group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.sql_text import quoted
from parcelcast.limits import rows_per_task
from parcelcast.operators.buckets import compute_bucket_edges, with_bucket
from parcelcast.operators.joins import attach_statistics
from parcelcast.workspace import materialize_to_parquet

_SPAN = "_span"
_BUCKET = "_bucket"
_SPAN_POSITION = "_place_in_span"
_OFFSET = "_rows_before_span"

# Hash partitioning distributes spans unevenly, so target several spans per task and a fraction of its row limit.
_SPANS_PER_TASK = 4
_TASK_FILL = 0.25


def fill_in_order(
    df: DataFrame,
    order_by: str,
    by: Sequence[str] = (),
    *,
    carry: Sequence[str] = (),
    interpolate: Sequence[str] = (),
    first_value: float | None = None,
    position: str | None = None,
    n_spans: int | None = None,
) -> DataFrame:
    """Apply forward fill, interpolation and row numbering with a single shuffle of the full-width rows.

    Args:
        df: Input DataFrame.
        order_by: Sort key column.
        by: Grouping columns. Groups are ordered independently, and values never propagate between them.
        carry: Columns to forward-fill with the last non-null value. Leading nulls remain.
        interpolate: Columns to cast to double and linearly interpolate by row number. Leading nulls
            remain and trailing nulls take the last non-null value.
        first_value: Overwrites the interpolated columns in each group's first row, so there are no leading nulls.
        position: Name of an output column for the zero-based row number within each group.
        n_spans: Number of sort key ranges. By default it is derived from the row count.
    """
    span_window = Window.partitionBy(_SPAN).orderBy(order_by)
    spanned_df = _assign_spans(df, order_by, by, n_spans).withColumn(
        _SPAN_POSITION, F.row_number().over(span_window) - 1
    )
    boundaries_df = _compute_span_boundaries(
        spanned_df, order_by, by, carry, interpolate
    )

    cumulative_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_exprs = {
        name: F.last(name, ignorenulls=True).over(cumulative_window) for name in carry
    }
    output_exprs = {name: F.coalesce(name, f"_before_{name}") for name in carry}
    row_number = F.col(_OFFSET) + F.col(_SPAN_POSITION)
    for name in interpolate:
        # Use lead instead of a reverse-ordered window to avoid a second sort.
        point_sql = f"IF({quoted(name)} IS NULL, NULL, struct({_SPAN_POSITION} AS at, double({quoted(name)}) AS value))"
        nearest_exprs[f"_near_before_{name}"] = F.expr(
            f"last({point_sql}) IGNORE NULLS"
        ).over(cumulative_window)
        nearest_exprs[f"_near_after_{name}"] = F.expr(
            f"lead({point_sql}) IGNORE NULLS"
        ).over(span_window)
        prev_point = F.coalesce(
            _to_group_position(f"_near_before_{name}"), f"_before_{name}"
        )
        next_point = F.coalesce(
            _to_group_position(f"_near_after_{name}"), f"_after_{name}"
        )
        current_value = F.col(name).cast("double")
        if first_value is not None:
            first_point = F.struct(
                F.lit(0).cast("long").alias("at"),
                F.lit(float(first_value)).alias("value"),
            )
            prev_point = F.when(prev_point.at > 0, prev_point).otherwise(first_point)
            current_value = F.when(row_number > 0, current_value).otherwise(
                first_point.value
            )
        delta = F.try_divide(
            (next_point.value - prev_point.value) * (row_number - prev_point.at),
            next_point.at - prev_point.at,
        )
        output_exprs[name] = F.coalesce(
            current_value, prev_point.value + delta, prev_point.value
        )
    if position:
        output_exprs[position] = row_number

    filled_df = (
        spanned_df.withColumns(nearest_exprs)
        .join(boundaries_df, _SPAN, "left")
        .withColumns(output_exprs)
    )
    return filled_df.drop(*(set(filled_df.columns) - {*df.columns, position}))


def row_position(
    df: DataFrame, order_by: str, by: Sequence[str] = (), name: str = "row_pos"
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, regardless of gaps in the sort key."""
    return fill_in_order(df, order_by, by, position=name)


def forward_fill(
    df: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the column's last non-null value, with no lookback limit."""
    return fill_in_order(df, order_by, by, carry=columns)


def interpolate_linear(
    df: DataFrame, column: str, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls by linear interpolation between the nearest non-null values, measuring distance in rows."""
    return fill_in_order(df, order_by, by, interpolate=[column])


def override_at(
    df: DataFrame,
    column: str,
    position: int,
    value: object,
    order_by: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Set ``column`` to ``value`` at zero-based row ``position`` of each group, whether or not it is null."""
    if position == 0:
        # The first row has the minimum sort key, so it can be found without sorting.
        marked_df = attach_statistics(
            df, df.groupBy(*by).agg(F.min(order_by).alias("_mark")), by
        )
        is_target = F.col(order_by) == F.col("_mark")
    else:
        marked_df = row_position(df, order_by, by, "_mark")
        is_target = F.col("_mark") == position
    return marked_df.withColumn(
        column, F.when(is_target, F.lit(value)).otherwise(F.col(column))
    ).drop("_mark")


def running_totals(
    df: DataFrame, totals: Mapping[str, str], order_by: str, by: Sequence[str]
) -> DataFrame:
    """Add per-group cumulative sums that include the current row. ``totals`` maps output names to input columns.

    Key ranges can vary widely between groups, so spans are derived from a materialized range partitioning.
    """
    partitioned_df = materialize_to_parquet(
        df.repartitionByRange(*by, order_by).withColumn(_BUCKET, F.spark_partition_id())
    )
    spanned_df = partitioned_df.withColumn(_SPAN, F.struct(_BUCKET, *by)).drop(_BUCKET)
    group_window = Window.partitionBy(*[F.col(_SPAN)[name] for name in by])
    preceding_window = group_window.orderBy(F.col(_SPAN)[_BUCKET]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    span_totals_df = spanned_df.groupBy(_SPAN).agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    offsets_df = span_totals_df.select(
        _SPAN,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in totals
        ],
    )
    cumulative_window = (
        Window.partitionBy(_SPAN)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_exprs = {
        name: F.col(name) + F.sum(column).over(cumulative_window)
        for name, column in totals.items()
    }
    return spanned_df.join(offsets_df, _SPAN).withColumns(sum_exprs).drop(_SPAN)


def with_neighbours(
    df: DataFrame, value: Column, position: str, by: Sequence[str], rows_per_span: int
) -> DataFrame:
    """Add the lag and lead of a non-null ``value`` as ``previous`` and ``following``; null at group boundaries.

    ``position`` is a row number and may have gaps. Only each span's first and last rows enter the group-wide window.
    """
    span_window = Window.partitionBy(
        *by, F.floor(F.col(position) / rows_per_span)
    ).orderBy(position)
    lag_lead_exprs = {"previous": F.lag(value), "following": F.lead(value)}
    neighbours_df = df.withColumns(
        {name: expr.over(span_window) for name, expr in lag_lead_exprs.items()}
    )
    is_interior = F.isnotnull("previous") & F.isnotnull("following")
    group_window = Window.partitionBy(*by).orderBy(position)
    boundary_exprs = {
        name: F.coalesce(name, expr.over(group_window))
        for name, expr in lag_lead_exprs.items()
    }
    return neighbours_df.filter(is_interior).union(
        neighbours_df.filter(~is_interior).withColumns(boundary_exprs)
    )


def gap_runs(
    df: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of consecutive nulls: column_name, start_pos, run_length and kind.

    The kind is ``leading`` if the run includes the group's first row, else ``trailing`` if it includes the last,
    else ``inner``.
    """
    # Identify each null run by the sort key of the last non-null row before it.
    sort_key = F.col(order_by)
    non_null_keys = {
        f"_known_{name}": F.when(F.isnotnull(name), sort_key) for name in columns
    }
    filled_df = fill_in_order(
        df.withColumns(non_null_keys),
        order_by,
        by,
        carry=list(non_null_keys),
        position="_pos",
    )
    run_keys = [F.col(f"_known_{name}").alias(name) for name in columns]
    runs_df = (
        filled_df.unpivot([*by, sort_key, "_pos"], run_keys, "column_name", "_run")
        .filter(~F.col("_run").eqNullSafe(sort_key))
        .groupBy(*by, "column_name", "_run")
        .agg(F.min("_pos").alias("start_pos"), F.count("*").alias("run_length"))
    )
    with_group_size_df = attach_statistics(
        runs_df, df.groupBy(*by).agg(F.count("*").alias("_n_rows")), by
    )
    start_pos = F.col("start_pos")
    kind = F.when(start_pos == 0, "leading").when(
        start_pos + F.col("run_length") == F.col("_n_rows"), "trailing"
    )
    return with_group_size_df.withColumn("kind", kind.otherwise("inner")).drop(
        "_run", "_n_rows"
    )


def _assign_spans(
    df: DataFrame, order_by: str, by: Sequence[str], n_spans: int | None
) -> DataFrame:
    """Assign each row to a span. For large inputs, the row count sets the partition count, not the session default."""
    n_rows = df.count()
    n_partitions = int(n_rows / (_TASK_FILL * rows_per_task(df)))
    is_large = n_partitions > df.sparkSession.sparkContext.defaultParallelism
    if is_large and n_spans is None:
        n_spans = _SPANS_PER_TASK * n_partitions
    bucketed_df = with_bucket(
        df,
        _BUCKET,
        F.col(order_by),
        compute_bucket_edges(df, order_by, n_spans, n_rows),
    )
    spanned_df = bucketed_df.withColumn(_SPAN, F.struct(_BUCKET, *by))
    return spanned_df.repartition(n_partitions, _SPAN) if is_large else spanned_df


def _compute_span_boundaries(
    spanned_df: DataFrame,
    order_by: str,
    by: Sequence[str],
    carry: Sequence[str],
    interpolate: Sequence[str],
) -> DataFrame:
    """Compute each span's row offset and the nearest non-null values from the other spans in its group."""
    span_aggs = [F.count("*").alias("_n_rows")]
    span_aggs += [
        F.max_by(name, F.when(F.isnotnull(name), F.col(order_by))).alias(
            f"_last_{name}"
        )
        for name in carry
    ]
    for name in interpolate:
        value = F.col(name).cast("double")
        position = F.when(F.isnotnull(name), F.col(_SPAN_POSITION))
        span_aggs += [
            F.struct(
                F.min(position).alias("at"), F.min_by(value, position).alias("value")
            ).alias(f"_first_{name}"),
            F.struct(
                F.max(position).alias("at"), F.max_by(value, position).alias("value")
            ).alias(f"_last_{name}"),
        ]
    summary_df = spanned_df.groupBy(_SPAN).agg(*span_aggs)

    group_window = Window.partitionBy(*[F.col(_SPAN)[name] for name in by])
    bucket = F.col(_SPAN)[_BUCKET]
    preceding_window = group_window.orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = preceding_window.orderBy(bucket.desc())
    summary_df = summary_df.withColumn(
        _OFFSET, F.coalesce(F.sum("_n_rows").over(preceding_window), F.lit(0))
    )
    boundary_exprs = [
        F.last(f"_last_{name}", ignorenulls=True)
        .over(preceding_window)
        .alias(f"_before_{name}")
        for name in carry
    ]
    for name in interpolate:
        for endpoint, side, window in (
            ("last", "before", preceding_window),
            ("first", "after", following_window),
        ):
            point = F.when(
                F.col(f"_{endpoint}_{name}").at.isNotNull(),
                _to_group_position(f"_{endpoint}_{name}"),
            )
            boundary_exprs.append(
                F.last(point, ignorenulls=True).over(window).alias(f"_{side}_{name}")
            )
    return summary_df.select(_SPAN, _OFFSET, *boundary_exprs)


def _to_group_position(point_column: str) -> Column:
    """Convert a point's position from span-relative to group-relative."""
    point = F.col(point_column)
    return point.withField("at", F.col(_OFFSET) + point.at)
