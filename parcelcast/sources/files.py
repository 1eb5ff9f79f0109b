"""I/O helpers for small files, such as reports and model metadata, on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of files and directories matching a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def commit_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed temp file to ``path``, overwriting any existing file. Readers never see a partial write."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(
        file_system, resolve_hadoop_path(spark, temp_path)[1], target_path, options
    )


def make_temp_path(path: str) -> str:
    """Return a unique temp path in the same directory as ``path``, prefixed so Spark readers ignore it."""
    parent_dir, separator, _ = str(path).rpartition("/")
    return f"{parent_dir}{separator}_draft-{uuid.uuid4().hex}"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single JSON document atomically."""
    temp_path = make_temp_path(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        # Skip the local checksum sidecar file, which would not be renamed along with the data file.
        file_system = file_system.getRawFileSystem()
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    commit_file(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
