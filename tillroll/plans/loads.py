"""Load results into document collections and warehouse tables."""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct

from tillroll.errors import DataQualityError
from tillroll.filesystem import validate_path_component
from tillroll.operators.gates import EXPECTED_LOADED_ROWS, check_row_count
from tillroll.operators.metrics import ACCOUNT_KEY
from tillroll.plans.progress import find_pending_loads
from tillroll.plans.staging import deduplicate_accounts, get_load_key_columns
from tillroll.sinks.documents import DocumentCollection, DocumentCounts
from tillroll.sinks.versioned import VersionedTable
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_parquet


def append_documents(
    spark: SparkSession,
    source: str,
    collection: str,
    batch: str | None = None,
    file_format: str = "json",
    options: dict[str, str] | None = None,
) -> DocumentCounts:
    """Append a Parquet dataset to a collection, one flat document per row, and return the document counts.

    A source with a ``load_date`` is appended one load at a time, in date order. Every call appends again unless it
    reuses an earlier ``batch`` name, in which case it writes only what that batch is still missing. ``options`` are
    passed to Spark's writer for the file format.
    """
    source_df = read_parquet(spark, source)
    sink = DocumentCollection(spark, collection, file_format, options)
    batch_id = lit(validate_path_component(batch) if batch else uuid.uuid4().hex)
    return sink.counts(
        sink.append(
            source_df, concat_ws("_", *get_load_key_columns(source_df), batch_id)
        )
    )


def upsert_customer_documents(loads: DataFrame, collection: str) -> DataFrame:
    """Upsert one JSON document per customer and country, and return the collection.

    Only pending loads are applied. Each account keeps the values with the latest ``load_date``, so loads may
    arrive in any order.
    """
    table = VersionedTable(loads.sparkSession, collection, "json")
    pending = find_pending_loads(loads, table.notes.get("loads", {}), in_order=False)
    existing = table.read_if_present()
    if existing is not None and not pending.dates:
        return existing
    value_cols = ("monetary", "frequency", "last_purchase")
    updates = deduplicate_accounts(pending.rows).selectExpr(
        *ACCOUNT_KEY,
        *value_cols,
        "load_date AS first_loaded",
        "load_date AS last_loaded",
    )
    merged = (
        (updates if existing is None else updates.unionByName(existing))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            max_by(struct(*value_cols), "last_loaded").alias("latest"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )
    table.replace(
        merged.select(*ACCOUNT_KEY, "latest.*", "first_loaded", "last_loaded"),
        loads=pending.applied,
    )
    return table.read()


def load_table(warehouse: Warehouse, source: str, table_name: str) -> int:
    """Overwrite a warehouse table's data and schema from Parquet files, and return the row count.

    An empty source fails and leaves the table unchanged; a source with ten rows or fewer logs a warning.
    """
    return load_tables(warehouse, {table_name: source})[table_name]


def load_tables(warehouse: Warehouse, sources: Mapping[str, str]) -> dict[str, int]:
    """Load multiple tables as in :func:`load_table`. No table is overwritten unless all loads succeed."""
    source_dfs = {
        table_name: read_parquet(warehouse.spark, source)
        for table_name, source in sources.items()
    }
    return warehouse.publish_counted(source_dfs, EXPECTED_LOADED_ROWS)


def load_table_by_date(
    warehouse: Warehouse, source: str, table_name: str
) -> tuple[DataFrame, dict[date, int]]:
    """Overwrite a table once per ``load_date``, in order. Return the loaded rows and per-load replaced row counts.

    A single pass writes each load to its own partition. Each written partition is then counted and committed as a
    table version, so the cost of a backlog is linear in its size and the table ends up with the latest load.
    """
    source_df = read_parquet(warehouse.spark, source)
    table = warehouse.versions(table_name)
    staging_dir = table.stage(
        source_df.withColumn("load", col("load_date")), partition_by=["load"]
    )
    loaded = table.read_folders([staging_dir], source_df.schema)
    row_counts = dict(loaded.groupBy("load_date").count().collect())
    check_row_count(sum(row_counts.values()), table_name)
    if None in row_counts:
        raise DataQualityError(
            f"{table_name}: {row_counts[None]} rows have no load_date"
        )
    previous_count = table.read().count() if table.version.number else 0
    replaced_counts = {}
    for load_date, row_count in sorted(row_counts.items()):
        check_row_count(row_count, f"{table_name} of {load_date}", EXPECTED_LOADED_ROWS)
        table.commit(
            [f"{staging_dir}/load={load_date}"], source_df.schema, rows=row_count
        )
        replaced_counts[load_date], previous_count = previous_count, row_count
    warehouse.register(table_name)
    return loaded, replaced_counts
