"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job loses the data
and a job cannot read the table it overwrites. Instead, each write goes to a new directory, and a
small numbered commit file then lists the directories that make up the table:

    <table>/_versions/_version=<id>/[<partition column>=<value>/]part-*
    <table>/_commits/<number>.json

Old versions and commits are never deleted. Each table supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import create_empty_df
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import create_zstd_writer, new_scratch_path

PartitionValue = int | date | None

# Partition discovery reads this key as a column, so it must not collide with a data column.
_VERSION_KEY = "_version"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


class Table:
    """A versioned Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = f"{path}/_versions"
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._commits.last_name("*.json") is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, such as the writer's progress."""
        commit = self._last_commit()
        return commit.notes if commit else {}

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        return self._paths(self._required_commit().folders)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._required_commit()
        return self._read(commit, commit.folders)

    def replace(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the new snapshot."""
        previous_commit = self._last_commit()
        version = _new_version()
        create_zstd_writer(df).parquet(f"{self._versions}/{version}")
        self._commit(previous_commit, df.schema, [version], metadata)
        return self.read()

    def superseded(self) -> list[str]:
        """List version directories unused by the current snapshot, for retention cleanup.

        Call only while no job is writing to the table, since uncommitted versions are listed too.
        """
        active_versions = {
            folder.split("/")[0] for folder in self._required_commit().folders
        }
        versions = Folder(self.spark, self._versions).names(f"{_VERSION_KEY}=*")
        return [
            f"{self._versions}/{name}"
            for name in versions
            if name not in active_versions
        ]

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._versions)
        return reader.parquet(*paths).to(schema.toNullable())

    def _read(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return (
            self._load(self._paths(folders), schema)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self._versions}/{folder}" for folder in folders]

    def _last_commit(self) -> Commit | None:
        name = self._commits.last_name("*.json")
        return Commit(**json.loads(self._commits.read_text(name))) if name else None

    def _required_commit(self) -> Commit:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return commit

    def _commit(
        self,
        previous_commit: Commit | None,
        schema: StructType,
        folders: list[str],
        metadata: Mapping[str, Any] | None,
    ) -> None:
        number = previous_commit.number + 1 if previous_commit else 0
        commit = Commit(number, schema.jsonValue(), folders, dict(metadata or {}))
        self._commits.create_text(f"{number:012d}.json", json.dumps(asdict(commit)))


class PartitionedTable(Table):
    """A Parquet table partitioned by an integer or date column, with per-partition overwrites."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> DataFrame:
        previous_commit = self._last_commit()
        self._commit(previous_commit, df.schema, self._save_partitions(df), metadata)
        return self.read()

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in `df`."""
        return [value for (value,) in df.select(self.column).distinct().collect()]

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions. File listing and join size estimates cover only these."""
        commit = self._required_commit()
        partition_names = self._folder_names(values)
        return self._read(
            commit,
            [f for f in commit.folders if _get_partition_name(f) in partition_names],
        )

    def replace_partitions(
        self,
        df: DataFrame,
        values: Iterable[PartitionValue],
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`. Those with no rows in `df` become empty."""
        previous_commit = self._last_commit()
        target_partitions = self._folder_names(values)
        new_folders = self._save_partitions(df)
        unexpected_partitions = {
            _get_partition_name(folder) for folder in new_folders
        } - target_partitions
        if unexpected_partitions:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        existing = previous_commit.folders if previous_commit else []
        unchanged = [
            folder
            for folder in existing
            if _get_partition_name(folder) not in target_partitions
        ]
        self._commit(previous_commit, df.schema, unchanged + new_folders, metadata)

    def _folder_names(self, values: Iterable[PartitionValue]) -> set[str]:
        return {
            f"{self.column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _save_partitions(self, df: DataFrame) -> list[str]:
        version = _new_version()
        path = f"{self._versions}/{version}"
        create_zstd_writer(df).partitionBy(self.column).parquet(path)
        return [
            f"{version}/{name}"
            for name in Folder(self.spark, path).names(f"{self.column}=*")
        ]


class Warehouse:
    """A directory of named tables. Defaults to a new directory in scratch storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def partitioned(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_column)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def names(self) -> list[str]:
        return [
            n
            for n in Folder(self.spark, self.folder).names("*")
            if self.table(n).exists()
        ]

    def superseded(self) -> list[str]:
        """Combine `Table.superseded` across all tables, for warehouse-wide retention cleanup."""
        return [
            folder for name in self.names() for folder in self.table(name).superseded()
        ]

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name in self.names():
            self[name].createOrReplaceTempView(name)


def _new_version() -> str:
    return f"{_VERSION_KEY}=v{uuid4().hex}"


def _get_partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]
