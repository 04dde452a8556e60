"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before writing, so a job that fails
midway loses the table, and a job cannot overwrite its own input. Here each write
goes to a new folder, which a small commit file then adds to the table.
Files are never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weatherwork.operators.extremes import get_last_row_per_key
from weatherwork.sources.folder import HadoopDirectory

COMMITS_DIR = "_commits"
# Use partition-style naming so Spark can read partitions from different writes together.
WRITE_PREFIX = "write=w"
# Maximum number of commit files a reader has to open.
MAX_COMMIT_CHAIN_LENGTH = 32
# Orders upserted rows with the same key so the latest can be selected.
WRITE_VERSION_COLUMN = "written_in_version"


@dataclass(frozen=True)
class Commit:
    """A table version, made up of the `folders` of all commits from `since` through this one.

    If `keys` is set, rows are deduplicated by those columns, keeping the latest write.
    """

    since: int = 1
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)


class VersionedTable:
    """A versioned table at `path`. Writes commit keyword `notes` as metadata with the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._known_version = 0

    @property
    def version(self) -> int:
        """The latest version number, equal to the number of commits."""

        def is_uncommitted(version: int) -> bool:
            return not self._folder.exists(_commit_file_path(version))

        last_known, step = self._known_version, 1
        while not is_uncommitted(last_known + step):
            last_known, step = last_known + step, 2 * step
        candidates = range(last_known + 1, last_known + step)
        self._known_version = last_known + bisect_left(
            candidates, True, key=is_uncommitted
        )
        return self._known_version

    @property
    def notes(self) -> dict[str, Any]:
        """The custom metadata of the latest commit."""
        return self._commit(self.version).notes

    @property
    def is_fragmented(self) -> bool:
        """Whether compaction is due: delta folders exceed the base's size or are too numerous."""
        base_size, *delta_sizes = [
            self._folder.size_of(name) for name in self._folders(self.version)
        ] or [0]
        return (
            sum(delta_sizes) > base_size
            or len(delta_sizes) + 1 >= MAX_COMMIT_CHAIN_LENGTH
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of `version` (default: latest). Later writes don't affect it.

        Rows are sorted if the commit metadata includes `ordered_by`, a list of columns.
        """
        version = version or self.version
        if version == 0:
            raise FileNotFoundError(
                f"no table has been committed at {self._folder.path}"
            )
        commit = self._commit(version)
        folders = self._folders(version)
        schema = StructType.fromJson(commit.schema)
        columns = schema.fieldNames()
        needs_dedup = commit.keys and len(folders) > 1
        reader = self._spark.read.schema(
            schema.add(WRITE_VERSION_COLUMN, "long") if needs_dedup else schema
        )
        reader = reader.option("basePath", self._folder.path)
        df = reader.parquet(*map(self._folder.path_of, folders))
        if needs_dedup:
            df = get_last_row_per_key(df, commit.keys, [WRITE_VERSION_COLUMN])
        sort_columns = commit.notes.get("ordered_by")
        return (df.orderBy(sort_columns) if sort_columns else df).select(columns)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame with `schema` if none exists."""
        return (
            self.read()
            if self.version
            else self._spark.createDataFrame([], schema).limit(0)
        )

    def replace(self, df: DataFrame, *partition_by: str, **notes: Any) -> None:
        """Overwrite the entire table with `df`."""
        version = self.version + 1
        folders = self._write(df, *partition_by)
        self._publish(version, Commit(version, folders, df.schema.jsonValue(), notes))

    def replace_partitions(
        self, df: DataFrame, *partition_by: str, **notes: Any
    ) -> None:
        """Overwrite only the partitions present in `df`."""
        version = self.version + 1
        all_folders = self._folders(version - 1) + self._write(df, *partition_by)
        folders = list(
            {folder.partition("/")[2]: folder for folder in all_folders}.values()
        )
        self._publish(version, Commit(version, folders, df.schema.jsonValue(), notes))

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append `df` to an unpartitioned table."""
        version = self.version + 1
        base_version = self._commit(version - 1).since
        folders = self._write(df)
        if version - base_version >= MAX_COMMIT_CHAIN_LENGTH:
            base_version = version
            folders = self._folders(version - 1) + folders
        self._publish(
            version, Commit(base_version, folders, df.schema.jsonValue(), notes)
        )

    def upsert(self, df: DataFrame, keys: list[str], **notes: Any) -> None:
        """Upsert `df`, which must have one row per key, into an unpartitioned table.

        Only `df` is written, unless `keys` have changed or the table `is_fragmented`.
        """
        version = self.version + 1
        last_commit = self._commit(version - 1)
        versioned_df = df.withColumn(WRITE_VERSION_COLUMN, F.lit(version).cast("long"))
        base_version = last_commit.since
        if version > 1 and (last_commit.keys != keys or self.is_fragmented):
            combined_df = versioned_df.unionByName(
                self.read(), allowMissingColumns=True
            )
            versioned_df = get_last_row_per_key(
                combined_df, keys, [WRITE_VERSION_COLUMN]
            )
            base_version = version
        folders = self._write(versioned_df.sortWithinPartitions(keys))
        self._publish(
            version, Commit(base_version, folders, df.schema.jsonValue(), notes, keys)
        )

    def compact(self) -> None:
        """Compact an unpartitioned table into one folder, preserving its rows and `notes`."""
        if not any("/" in folder for folder in self._folders(self.version)):
            self.replace(self.read(), **self.notes)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes for a retention job to remove."""
        referenced = {
            folder.partition("/")[0] for folder in self._folders(self.version)
        }
        folders = (
            name for name in self._folder.names_in("") if name.startswith(WRITE_PREFIX)
        )
        return [
            self._folder.path_of(name) for name in folders if name not in referenced
        ]

    def _write(self, df: DataFrame, *partition_by: str) -> list[str]:
        folders = [WRITE_PREFIX + uuid.uuid4().hex]
        df.write.parquet(
            self._folder.path_of(folders[0]), partitionBy=list(partition_by)
        )
        for _ in partition_by:
            entries = (
                (parent, name)
                for parent in folders
                for name in self._folder.names_in(parent)
            )
            folders = [f"{parent}/{name}" for parent, name in entries if "=" in name]
        return folders

    def _folders(self, version: int) -> list[str]:
        versions = range(self._commit(version).since, version + 1)
        return [folder for v in versions for folder in self._commit(v).folders]

    def _commit(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(_commit_file_path(version))))

    def _publish(self, version: int, commit: Commit) -> None:
        temp_path = f"{COMMITS_DIR}/{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(asdict(commit)))
        self._folder.rename(temp_path, _commit_file_path(version))


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether the path points to a versioned table rather than plain Parquet data."""
    directory = HadoopDirectory(spark, path)
    return not directory.is_file() and directory.exists(_commit_file_path(1))


def _commit_file_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:010d}.json"
