"""Versioned tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the existing data. Every write
therefore goes to a new folder and becomes visible only once a version manifest references it::

    <table>/data/write=<id>/part-*      immutable data files
    <table>/versions/00000003.json      manifest for version 3: folders, schema and commit metadata (notes)

A job records its progress, such as the batches it has applied, in ``notes``. This metadata is committed
atomically with the data, so a job can safely be rerun after stopping at any point. Each table supports one writer
at a time. This module never deletes data; :meth:`VersionedTable.superseded_folders` lists what can be expired.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.filesystem import create_json, list_names, qualify_path, read_json

# Preserve null fields and full timestamp precision so that rows round-trip through JSON unchanged.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Number of appended folders at one compaction level that are merged into a single folder at the next level.
_COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version 0 represents the table before its first commit."""

    number: int
    folders: Sequence[str]
    schema: StructType
    notes: Mapping[str, Any]


class VersionedTable:
    """A table of Parquet or JSON files under ``path``, as of the version that was current when opened."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.file_format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self.version = next(
            iter(self._recent_versions(1)), TableVersion(0, [], StructType(), {})
        )

    @property
    def notes(self) -> Mapping[str, Any]:
        """The commit metadata recorded with the current version."""
        return self.version.notes

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.version.number:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return self.read_folders(self.version.folders, self.version.schema)

    def read_if_present(self) -> DataFrame | None:
        """Read the current snapshot, or return None if nothing has been committed."""
        return self.read() if self.version.number else None

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the latest :meth:`append`."""
        return self.read_folders(self.version.folders[-1:], self.version.schema)

    def read_before_last_append(self) -> DataFrame | None:
        """Read the rows written before the latest append, or return None if there has been only one append."""
        previous_folders = self.version.folders[:-1]
        return (
            self.read_folders(previous_folders, self.version.schema)
            if previous_folders
            else None
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        """Replace the table's data and schema. ``df`` may be derived from this table."""
        self.commit([self.stage(df, partition_by)], df.schema, **notes)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        gather: bool = True,
        **notes: Any,
    ) -> None:
        """Append rows, compacting existing folders eight at a time so that a million appends leave under 50 folders.

        Rows are rebalanced to reduce the file count per partition. Disable ``gather`` if they are already co-located.
        """
        folders = list(self.version.folders)
        while len(folders) >= _COMPACTION_FAN_IN and _get_compaction_level(
            folders[-_COMPACTION_FAN_IN]
        ) == _get_compaction_level(folders[-1]):
            compacted_df = self.read_folders(
                folders[-_COMPACTION_FAN_IN:], self.version.schema
            ).hint("rebalance", *partition_by)
            folders[-_COMPACTION_FAN_IN:] = [
                self.stage(
                    compacted_df, partition_by, _get_compaction_level(folders[-1]) + 1
                )
            ]
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and gather else df
        )
        self.commit([*folders, self.stage(output_df, partition_by)], df.schema, **notes)

    def stage(
        self, df: DataFrame, partition_by: Sequence[str] = (), compaction_level: int = 0
    ) -> str:
        """Write rows without exposing them to readers, and return the staged folder to audit and :meth:`commit`."""
        folder = f"write={'m' * compaction_level}w{uuid.uuid4().hex}"
        writer = (
            df.write.format(self.file_format)
            .options(**self._options)
            .partitionBy(*partition_by)
        )
        writer.save(self.location(folder))
        return folder

    def commit(self, folders: Sequence[str], schema: StructType, **notes: Any) -> None:
        """Commit a new table version consisting of exactly the given folders."""
        version = TableVersion(self.version.number + 1, list(folders), schema, notes)
        manifest = {
            "folders": version.folders,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        create_json(
            self.spark, f"{self.path}/versions/{version.number:08d}.json", manifest
        )
        self.version = version

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given staged or committed folders."""
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self._options)
        )
        df = reader.option("basePath", f"{self.path}/data").load(
            [self.location(name) for name in folders]
        )
        return df.select(*(f"`{name}`" for name in schema.names))

    def location(self, folder: str) -> str:
        """Return the full path of a staged or committed folder."""
        return f"{self.path}/data/{folder}"

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List folders not referenced by the last ``keep`` versions. Call only when no job is writing to the table."""
        retained_versions = self._recent_versions(max(keep, 1))
        referenced = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in version.folders
        }
        return [
            self.location(name)
            for name in list_names(self.spark, f"{self.path}/data")
            if name not in referenced
        ]

    def _recent_versions(self, count: int) -> list[TableVersion]:
        return [
            self._read_version(name)
            for name in list_names(self.spark, f"{self.path}/versions")[-count:]
        ]

    def _read_version(self, file_name: str) -> TableVersion:
        manifest = read_json(self.spark, f"{self.path}/versions/{file_name}")
        number = int(file_name.removesuffix(".json"))
        return TableVersion(
            number,
            manifest["folders"],
            StructType.fromJson(manifest["schema"]),
            manifest["notes"],
        )


def _get_compaction_level(folder: str) -> int:
    """Return a folder's compaction level, encoded in its name as one ``m`` per compaction."""
    return folder.removeprefix("write=").index("w")
