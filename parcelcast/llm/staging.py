"""Materialize intermediate results of iterative operators to shared storage so that they survive executor loss."""

import math

from pyspark.sql import Column, DataFrame, Observation

from parcelcast.limits import rows_per_task
from parcelcast.session import settings_in_force
from parcelcast.workspace import materialize_to_parquet

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and clean up its shuffle files immediately, as they are never read again."""
    with settings_in_force(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize_to_parquet(df)


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`materialize`, but also return counts or sums observed during the write (0 for empty input)."""
    observation = Observation()
    staged_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return staged_df, {name: value or 0 for name, value in observation.get.items()}


def compact(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` narrow rows into full-size partitions to avoid writing many small files."""
    return df.repartition(max(1, math.ceil(n_rows / rows_per_task(df))))
