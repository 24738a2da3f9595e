"""Stream files from a landing directory and apply each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.operators.skew import get_shuffle_partitions
from tillroll.session import session_settings
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.tables import SCHEMAS
from tillroll.workspace import scratch

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Keeps state off-heap, and uploads only the changelog for each batch.
_ROCKSDB_STATE = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Grouped lines take about 20x their on-disk size, so a split of Spark's default size needs gigabytes of memory.
_SPLIT_BYTES = 16 << 20


@dataclass(frozen=True)
class Landing:
    """A directory or glob where Parquet files of order lines arrive, with its trigger and rate limit settings.

    Without a ``poll_interval`` such as ``"5 minutes"``, a job processes the available files and then stops.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def lines(self) -> DataFrame:
        """Return the stream of incoming order lines."""
        return self._watch("parquet", SCHEMAS["order_lines"])

    def files(self) -> DataFrame:
        """Return a stream of each file's ``path``, readable or not. Zero-byte files count as not yet arrived."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._watch("binaryFile", schema).select("path")

    def _watch(self, file_format: str, schema: str) -> DataFrame:
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.load(
            self.path, file_format, schema, **read_options
        )

    def run(self, writer: DataStreamWriter, output: str) -> None:
        """Run a streaming query, checkpointing under ``output`` so the checkpoint and results share a lifecycle."""
        trigger_options = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        is_state_store_configured = self.spark.conf.get(_STATE_STORE, None) is not None
        with session_settings(
            self.spark, {} if is_state_store_configured else _ROCKSDB_STATE
        ):
            query = (
                writer.option("checkpointLocation", f"{output}/checkpoint")
                .trigger(**trigger_options)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def feed(
        self,
        stream: DataFrame,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Write a stream to a table, calling ``process_batch(batch_df, batch_id)`` on the new or changed rows.

        ``process_batch`` must commit to the table last, recording the batch ID as ``batch`` in the commit metadata
        (``notes``). Spark replays a batch if it stopped before checkpointing it, and that ID shows whether the batch
        is already committed. If no files have arrived yet, an empty batch with ID -1 creates the table.

        A larger backlog gets more tasks rather than larger ones: while the stream runs, the session reads files
        in small splits, and each batch uses at least as many shuffle partitions as it has input partitions.
        """

        @scratch()
        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if not has_batch(table, batch_id):
                num_partitions = max(
                    get_shuffle_partitions(batch_df.sparkSession),
                    batch_df.rdd.getNumPartitions(),
                )
                with session_settings(
                    batch_df.sparkSession,
                    {"spark.sql.shuffle.partitions": str(num_partitions)},
                ):
                    process_batch(batch_df, batch_id)
            else:
                # The state store advances only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        splits_too_large = self.spark._jconf.filesMaxPartitionBytes() > _SPLIT_BYTES
        split_settings = (
            {"spark.sql.files.maxPartitionBytes": str(_SPLIT_BYTES)}
            if splits_too_large
            else {}
        )
        with session_settings(self.spark, split_settings):
            self.run(
                stream.writeStream.outputMode("update").foreachBatch(
                    process_batch_once
                ),
                table.path,
            )
        if not table.version.number:
            process_batch_once(
                self.spark.createDataFrame([], stream.schema).limit(0), -1
            )


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a micro-batch has already been committed to the table."""
    return "batch" in table.notes and table.notes["batch"] >= batch_id
