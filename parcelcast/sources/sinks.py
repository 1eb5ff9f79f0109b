"""Idempotent output writers. Each write overwrites the previous output, so reruns do not duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from parcelcast.functions.formatting import fixed_decimals
from parcelcast.operators.columns import columns_of_type, project
from parcelcast.session import settings_in_force
from parcelcast.sources import files

# Compresses wide numeric tables much better than the default codec, Snappy.
_CODEC = "zstd"

# Concurrent writers let a task write to a few output partitions without sorting its rows first.
_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    with settings_in_force(df.sparkSession, _WRITER_CONFIG if partition_by else {}):
        df.write.parquet(
            path,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            compression=_CODEC,
        )
    return project(df.sparkSession.read.schema(df.schema).parquet(path), *df.columns)


def format_decimals(df: DataFrame, decimals: int) -> DataFrame:
    """Format every floating-point column as a string with exactly ``decimals`` decimal places."""
    float_cols = columns_of_type(df.schema, DoubleType, FloatType)
    return df.withColumns({name: fixed_decimals(name, decimals) for name in float_cols})


def write_csv(
    df: DataFrame,
    path: str,
    order_by: str,
    *,
    decimals: int = 4,
    single_file: bool = False,
) -> None:
    """Write CSV with a header and fixed decimal places, sorting by ``order_by`` and then dropping that column.

    By default, ``path`` is a directory of part files written in parallel, whose names follow the sort order. With
    ``single_file``, it is one file, which limits the write to a single task.
    """
    # Format after sorting so that the shuffle moves numbers rather than strings.
    sorted_df = (
        df.repartition(1).sortWithinPartitions(order_by)
        if single_file
        else df.orderBy(order_by)
    )
    writer = format_decimals(sorted_df.drop(order_by), decimals).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if not single_file:
        writer.csv(path, mode="overwrite")
        return

    spark = df.sparkSession
    staging_dir = files.make_temp_path(path)
    writer.option("maxRecordsPerFile", 0).csv(staging_dir)
    (part_file,) = files.list_names(spark, f"{staging_dir}/part-*")
    files.commit_file(spark, f"{staging_dir}/{part_file}", path)
    file_system, staging_hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
    file_system.delete(staging_hadoop_path, True)
