"""Collections of flat documents, stored by default as JSON Lines for import into document stores."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import StructType

from tillroll.filesystem import TemporaryDirectory, exists, list_names, publish_path
from tillroll.sinks.versioned import JSON_OPTIONS

logger = logging.getLogger(__name__)

_BATCH_COLUMN = "appended_as"

# Options each format needs for a lossless write/read round trip.
_LOSSLESS_FORMAT_OPTIONS = {
    "json": JSON_OPTIONS,
    "csv": {
        "escape": '"',
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        "multiLine": "true",
        "timestampNTZFormat": JSON_OPTIONS["timestampNTZFormat"],
    },
}


@dataclass(frozen=True)
class DocumentCounts:
    """Stored document counts for selected batches and for the whole collection."""

    inserted: int
    total: int


class DocumentCollection:
    """An append-only collection with one subfolder per batch, in any file format Spark supports.

    ``options`` are passed to the writer and reader. Always open a collection with the same format and options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "json",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = {
            **_LOSSLESS_FORMAT_OPTIONS.get(file_format, {}),
            **(options or {}),
        }

    def append(self, df: DataFrame, batch: Column) -> list[str]:
        """Append one document per row, partitioned by ``batch``, and return the batch subfolders.

        All batches are written in one pass, then each is published atomically in name order.
        Existing batches are skipped, so the call is idempotent. An empty input writes nothing.
        """
        if df.isEmpty():
            return []
        staging_dir = TemporaryDirectory(self.spark, self.path, "_draft")
        try:
            writer = (
                df.withColumn(_BATCH_COLUMN, batch)
                .write.partitionBy(_BATCH_COLUMN)
                .options(**self._options)
            )
            writer.save(staging_dir.path, self._format, "append")
            batch_folders = list_names(self.spark, staging_dir.path)
            for folder in batch_folders:
                if not exists(self.spark, f"{self.path}/{folder}"):
                    publish_path(
                        self.spark,
                        f"{staging_dir.path}/{folder}",
                        f"{self.path}/{folder}",
                    )
        finally:
            staging_dir.remove()
        return batch_folders

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the collection as a DataFrame with one row per document."""
        if not list_names(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self._scan(schema, "FAILFAST")

    def counts(self, batch_folders: Sequence[str]) -> DocumentCounts:
        """Count the documents in the given batch subfolders and in the whole collection."""
        counts = DocumentCounts(0, 0)
        if list_names(self.spark, self.path):
            documents_df = self._scan("no_column_is_read string", "PERMISSIVE")
            is_inserted = expr("split_part(_metadata.file_path, '/', -2)").isin(
                *batch_folders
            )
            counts = DocumentCounts(
                *documents_df.agg(count_if(is_inserted), count("*")).first()
            )
        logger.info(
            "%s: %d documents inserted, %d in all",
            self.path,
            counts.inserted,
            counts.total,
        )
        return counts

    def _scan(self, schema: StructType | str, mode: str) -> DataFrame:
        # Use a random nullValue sentinel; otherwise the CSV reader also parses quoted empty strings as null.
        options = {
            "nullValue": uuid.uuid4().hex,
            "mode": mode,
            "recursiveFileLookup": "true",
            **self._options,
        }
        return self.spark.read.load(self.path, self._format, schema, **options)
