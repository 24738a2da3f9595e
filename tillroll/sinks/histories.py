"""Incremental storage for SCD Type 2 tables, so that a merge does not rewrite the full history.

Closed versions are immutable, so each merge appends the ones it closes. Only the open versions are rewritten.
Both are written in a single pass and become visible in a single commit.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.filesystem import list_names
from tillroll.sinks.versioned import VersionedTable

_CLOSED_PARTITION = "/state=closed"


def read_open_versions(table: VersionedTable) -> DataFrame | None:
    """Read the open versions (the only rows a merge can change), or return None if there are none."""
    open_folders = [
        folder
        for folder in table.version.folders
        if not folder.endswith(_CLOSED_PARTITION)
    ]
    return (
        table.read_folders(open_folders, table.version.schema) if open_folders else None
    )


def write_versions(
    table: VersionedTable,
    versions_df: DataFrame,
    keep_closed: bool = True,
    **notes: Any,
) -> DataFrame:
    """Replace the open versions, or all versions if ``keep_closed`` is false, and return the full history."""
    staged_folder = table.stage(
        versions_df.withColumn("state", expr("IF(valid_to IS NULL, 'open', 'closed')")),
        ["state"],
    )
    new_folders = [
        f"{staged_folder}/{name}"
        for name in list_names(table.spark, table.location(staged_folder))
    ]
    closed_folders = [
        folder
        for folder in table.version.folders
        if keep_closed and folder.endswith(_CLOSED_PARTITION)
    ]
    table.commit(
        closed_folders + new_folders or [staged_folder], versions_df.schema, **notes
    )
    return table.read()
