"""A merge-on-read table with one row per key, designed for frequent small upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ranking import nulls_last_order, keep_best_row
from tillroll.sinks.versioned import VersionedTable


class MergeOnReadTable(VersionedTable):
    """A table that appends each batch's changes and resolves the latest row per key at read time.

    An upsert therefore writes only its changes. After ``max_folders`` upserts, compaction drops the superseded rows.
    ``partition_by`` may list a subset of the key columns to enable partition pruning on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_folders: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.partition_by = partition_by
        self.max_folders = max_folders

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``. Keys must be unique in each; batch IDs must increase."""
        changes_df = df.selectExpr("*", f"{batch_id}L AS _batch", "false AS _removed")
        if removed is not None:
            tombstones_df = removed.selectExpr(
                *self.keys, f"{batch_id}L AS _batch", "true AS _removed"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        notes = {"batch": batch_id, "keys": list(self.keys)}
        update_count = self.notes.get("updates", 0)
        if update_count < self.max_folders:
            self.append(
                changes_df, self.partition_by, updates=update_count + 1, **notes
            )
        else:
            compacted_df = self._latest(changes_df.union(super().read())).hint(
                "rebalance", *self.partition_by
            )
            self.replace(compacted_df, self.partition_by, updates=1, **notes)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        df = super().read()
        current_df = (
            self._latest(df)
            if len(self.version.folders) > 1
            else df.filter("NOT _removed")
        )
        return current_df.drop("_batch", "_removed")

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_best_row(
            df, self.keys, nulls_last_order("-_batch", "_removed")
        ).filter("NOT _removed")


def read_current_snapshot(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current snapshot of a keyed or unkeyed versioned table. Safe to call during a concurrent write."""
    table = VersionedTable(spark, path, file_format)
    return (
        MergeOnReadTable(spark, path, table.notes["keys"])
        if "keys" in table.notes
        else table
    ).read()
