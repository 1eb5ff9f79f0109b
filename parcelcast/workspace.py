"""Storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources.files import qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on shared storage, setting it as the checkpoint directory if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{qualify_path(spark, configured_dir)}/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelcast-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path on shared storage."""
    return (
        str(output_dir).rstrip("/") if output_dir else make_unique_path(spark, "output")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads benefit from column pruning."""
    path = make_unique_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
