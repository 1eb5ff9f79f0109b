"""Range buckets of roughly equal size, for processing sorted data in parallel."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.limits import rows_per_task

_MAX_BUCKETS = 1 << 18
_BUCKETS_PER_CORE = 4
_SAMPLES_PER_BUCKET = 20


def compute_bucket_edges(
    df: DataFrame, column: str, n_buckets: int | None = None, n_rows: int | None = None
) -> list[float]:
    """Return ascending edges that split a numeric column into buckets of roughly equal size.

    By default there are enough buckets to use every core and keep each bucket within the rows-per-task limit. The
    edges come from a bounded sample; they only affect load balancing, never results. Pass ``n_rows`` if the row
    count is already known.
    """
    values_df = df.select(F.col(column).cast("double")).dropna()
    # Count all rows, including nulls, because on a Parquet table that only reads the footers.
    n_rows = df.count() if n_rows is None else n_rows
    if n_buckets is None:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(n_rows // rows_per_task(df), _BUCKETS_PER_CORE * n_cores)
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    fraction = min(1.0, _SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1))
    sample = np.sort(values_df.sample(fraction, seed=0).toArrow().column(0).to_numpy())
    step = max(1, math.ceil(len(sample) / n_buckets))
    return [
        edge for edge in np.unique(sample[step::step]).tolist() if math.isfinite(edge)
    ]


def with_bucket(
    df: DataFrame, output_col: str, value: Column, edges: Sequence[float]
) -> DataFrame:
    """Add an integer bucket index: the number of ascending ``edges`` at or below ``value``."""
    if not edges:
        return df.withColumn(output_col, F.when(value.isNotNull(), 0))
    # Adding zero normalises -0.0 to 0.0, which the binary search would otherwise treat as distinct values.
    splits = [-math.inf, *(edge + 0.0 for edge in edges), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_bucket_input", outputCol="_bucket_output"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_bucket_input", value.cast("double") + 0.0)
    )
    return bucketed_df.withColumn(output_col, F.col("_bucket_output").cast("int")).drop(
        "_bucket_input", "_bucket_output"
    )
