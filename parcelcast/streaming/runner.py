"""Streaming file sources and idempotent sinks for exactly-once processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelcast.operators.impute import nan_to_null
from parcelcast.session import settings_in_force
from parcelcast.sources import files
from parcelcast.sources.sinks import write_table
from parcelcast.sources.versioned import VersionedTable

Step = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]

_ARRIVAL = "arrival"

# RocksDB keeps state on executor disks rather than on the heap; changelog checkpointing writes only the changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and retention options for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files per source table in a micro-batch.
        poll_seconds: Trigger interval for a long-running query. By default, the job stops after
            processing the files available at startup.
        keep_versions: Number of summary table versions to retain per run; None retains all.
    """

    files_per_batch: int = 1_000
    poll_seconds: float | None = None
    keep_versions: int | None = 10


DEFAULT_STREAM_OPTIONS = Pace()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, pace: Pace
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream. It can be a single file or a directory that receives new files."""
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    # The default maxFileAge would skip files modified more than a week before the newest file.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )
    # The file source only accepts a single file through a glob, so use one that matches just the table name.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition, so a replay overwrites it instead of duplicating rows."""
    write_table(df, f"{path}/{_ARRIVAL}={batch_id}")


def append_to_table(
    stream: DataFrame, transform: Step, path: str, pace: Pace
) -> DataFrame:
    """Transform each micro-batch, append it to a Parquet table and return the table.

    Unlike a stream-static join, a join inside ``transform`` can adapt to the batch: it can avoid shuffling a
    full snapshot for a few rows, and it can salt hot keys.
    """
    spark = stream.sparkSession
    _run_stream(
        stream,
        lambda batch, batch_id: write_batch(transform(batch), path, batch_id),
        path,
        pace,
    )
    return (
        spark.read.parquet(path).drop(_ARRIVAL)
        if files.exists(spark, path)
        else transform(_empty_batch(stream))
    )


@dataclass(frozen=True)
class RunningSummary:
    """An aggregate table that is updated incrementally with each micro-batch.

    The batch ID is used as the table version, so a batch replayed after a restart is not double-counted.
    No watermark is needed and late data is never dropped.

    Attributes:
        path: Directory of the versioned table.
        summarize: Computes partial aggregates from a micro-batch.
        combine: Merges partial aggregates into one row per group.
    """

    path: str
    summarize: Step
    combine: Step

    def follow(
        self, stream: DataFrame, pace: Pace, before_merge: BatchHandler | None = None
    ) -> DataFrame:
        """Merge a stream into the table and return the result. ``before_merge`` is called on each batch first."""
        table = VersionedTable(stream.sparkSession, self.path, pace.keep_versions)

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            if before_merge:
                before_merge(batch, batch_id)
            latest = table.latest_version()
            if latest == batch_id:
                # Upstream stateful operators only commit their state once the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            changes = self.summarize(batch)
            table.commit(
                self.combine(
                    changes
                    if latest is None
                    else changes.unionByName(table.read(latest))
                ),
                batch_id,
            )

        _run_stream(stream, merge_batch, self.path, pace)
        if table.latest_version() is None:
            return self.combine(self.summarize(_empty_batch(stream)))
        return table.read()


def _run_stream(
    stream: DataFrame, handle_batch: BatchHandler, table_path: str, pace: Pace
) -> None:
    """Run a stream through ``handle_batch`` in update mode, resuming from the checkpoint next to the table."""
    spark = stream.sparkSession
    checkpoint_path = f"{table_path}_checkpoint"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _bind_table_to_checkpoint(spark, table_path, checkpoint_path)
        batch.persist()
        try:
            handle_batch(batch, batch_id)
        finally:
            batch.unpersist()

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with settings_in_force(spark, _STATE_STORE):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_table_to_checkpoint(
    spark: SparkSession, table_path: str, checkpoint_path: str
) -> None:
    """Bind a table to one checkpoint. A new one would restart batch IDs at 0, making new batches look like replays."""
    query_id = files.read_json(spark, f"{checkpoint_path}/metadata")["id"]
    marker_path = f"{table_path}/_stream.json"
    if not files.exists(spark, marker_path):
        files.write_json(spark, marker_path, {"id": query_id})
    elif files.read_json(spark, marker_path)["id"] != query_id:
        raise RuntimeError(
            f"{table_path} belongs to another checkpoint. Restore that, or start in a new output folder"
        )


def _empty_batch(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)
