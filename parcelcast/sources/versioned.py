"""A versioned Parquet table with atomic commits."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources import files


class VersionedTable:
    """A table that writes each version to its own directory and publishes it with a commit file.

    An interrupted write leaves the previous version current. Concurrent writers are not supported. If set,
    ``keep_versions`` limits how many of the versions written by this instance are retained; others are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least one version must be kept")
        self._spark = spark
        self._path = str(path)
        self._keep_versions = keep_versions
        self._own_folders: dict[int, str] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        if self._own_folders:
            return max(self._own_folders)
        commits = files.list_names(self._spark, f"{self._path}/commits/*.json")
        return int(commits[-1].removesuffix(".json")) if commits else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"{self._path} has no committed version")
        commit = files.read_json(self._spark, self._commit_path(version))
        return self._spark.read.parquet(f"{self._path}/{commit['folder']}")

    def note(self) -> str | None:
        """Return the latest version's commit note, if any."""
        version = self.latest_version()
        return (
            None
            if version is None
            else files.read_json(self._spark, self._commit_path(version)).get("note")
        )

    def commit(
        self, df: DataFrame, version: int | None = None, note: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``. ``version`` must increase and defaults to the next number."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self._path} is already at version {latest}")
        version_dir = f"data/{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{version_dir}")
        files.write_json(
            self._spark,
            self._commit_path(version),
            {"folder": version_dir, "note": note},
        )
        self._own_folders[version] = version_dir
        if self._keep_versions and len(self._own_folders) > self._keep_versions:
            self._remove_own(min(self._own_folders))

    def _remove_own(self, version: int) -> None:
        for path in (
            self._commit_path(version),
            f"{self._path}/{self._own_folders.pop(version)}",
        ):
            file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:012d}.json"
