"""Spark catalog tables that downstream models and analysts read with ``spark.table`` or SQL."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.filesystem import qualify_path
from tillroll.operators.gates import check_row_count
from tillroll.session import run_concurrently
from tillroll.sinks.versioned import VersionedTable
from tillroll.workspace import create_workspace, observe_metrics

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "retail"

# Ownership marker for catalog entries that a warehouse created and may therefore update.
_DESCRIPTION = "Published by tillroll"


class Warehouse:
    """A catalog database whose tables are stored under ``path``.

    A table is replaced by writing a new version and then updating its catalog entry, so a failed write leaves the
    previous data readable. The files are the source of truth: a session with an empty catalog can re-register them.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.database = database
        self._tables: dict[str, VersionedTable] = {}
        self._registered: dict[str, int] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(self.path)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new workspace, for trial runs."""
        path = create_workspace(spark, "warehouse")
        return cls(spark, path, database=path.rpartition("/")[2])

    def versions(self, name: str) -> VersionedTable:
        """Return the versioned table that backs ``name``."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.path}/{name}")
        return self._tables[name]

    def publish(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Replace a table's data and schema, then read it back through the catalog."""
        self.versions(name).replace(df, **notes)
        return self.table(name)

    def publish_counted(
        self, dfs: Mapping[str, DataFrame], expected_rows: int
    ) -> dict[str, int]:
        """Publish tables only once all are staged and non-empty. Warn on low row counts and return the counts."""

        def stage_table(name: str, table: VersionedTable) -> tuple[str, int]:
            observed_df, observation = observe_metrics(dfs[name], rows=count("*"))
            folder = table.stage(observed_df)
            check_row_count(observation.get["rows"], name, expected_rows)
            return folder, observation.get["rows"]

        staged_writes = run_concurrently(
            self.spark,
            *(partial(stage_table, name, self.versions(name)) for name in dfs),
        )
        for name, (folder, row_count) in zip(dfs, staged_writes):
            self.versions(name).commit([folder], dfs[name].schema, rows=row_count)
            logger.info("Loaded %d rows into %s.%s", row_count, self.database, name)
        for name in dfs:
            self.register(name)
        return {name: row_count for name, (_, row_count) in zip(dfs, staged_writes)}

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.register(name))

    def register(self, name: str) -> str:
        """Register a table's current version in the catalog and return its fully qualified name."""
        table = self.versions(name)
        full_name = f"`{self.database}`.`{name}`"
        version = table.version
        if not version.number:
            raise FileNotFoundError(f"The warehouse at {self.path} has no table {name}")
        if self._registered.get(name) != version.number:
            self._point(full_name, table)
            self._registered[name] = version.number
        return full_name

    def _point(self, full_name: str, table: VersionedTable) -> None:
        """Create or update the catalog entry: an external table for one folder, or a view over multiple folders."""
        catalog = self.spark.catalog
        schema = table.version.schema
        folders = table.version.folders
        new_type = "TABLE" if len(folders) == 1 else "VIEW"
        if catalog.tableExists(full_name):
            entry = catalog.getTable(full_name)
            if entry.description != _DESCRIPTION:
                raise ValueError(f"{full_name} belongs to another application")
            old_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            if (
                old_type == new_type == "TABLE"
                and self.spark.table(full_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_string(table.location(folders[0]))}"
                )
                catalog.refreshTable(full_name)
                return
            if "TABLE" in (old_type, new_type):
                # Warehouse tables are external, so this drops only the catalog entry, not the data files.
                self.spark.sql(f"DROP {old_type} {full_name}")
        if new_type == "TABLE":
            catalog.createTable(
                full_name, table.location(folders[0]), "parquet", schema, _DESCRIPTION
            )
        else:
            path_glob = table.location(f"{{{','.join(folders)}}}").replace("`", "``")
            comment = _quote_sql_string(_DESCRIPTION)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {full_name} COMMENT {comment} AS SELECT * FROM parquet.`{path_glob}`"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
