"""Size thresholds at which operators switch execution strategy. These session configs never affect results."""

from pyspark.sql import DataFrame

BROADCAST_BYTES = "spark.parcelcast.broadcastBytes"
ROWS_PER_TASK = "spark.parcelcast.rowsPerTask"


def broadcast_bytes(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows one task should process for a single key, range or training block."""
    return int(df.sparkSession.conf.get(ROWS_PER_TASK, "500000"))
