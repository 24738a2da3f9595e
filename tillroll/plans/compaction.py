"""Compaction of landed Parquet files into one table, with per-file row count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tillroll.errors import DataQualityError
from tillroll.filesystem import require_disjoint_paths, require_path
from tillroll.functions.money import line_total, sum_or_zero
from tillroll.functions.times import month_start
from tillroll.quality.files import count_rows_per_file, describe_parquet_files
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.deliveries import (
    list_input_files,
    relative_file_path,
    run_skipping_unreadable_files,
)
from tillroll.sources.tables import SCHEMAS


def compact_files(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with the order lines from all landed files, and return a per-file report.

    Rows are sorted by sale month and customer into evenly sized files, and record their input file in
    ``landed_file``. The table is committed only if its row counts match the input for every file. Empty and
    unreadable files do not fail the job; they are listed in the report, which is also written to ``<output>/files``.
    """
    require_path(spark, landing)
    require_disjoint_paths(spark, landing, output)
    table = VersionedTable(spark, output)
    source_df = spark.read.schema(SCHEMAS["order_lines"]).parquet(
        landing, recursiveFileLookup=True
    )
    derived_cols = {
        "landed_file": relative_file_path(spark, landing),
        "sale_month": month_start("invoice_date"),
    }

    def count_and_stage(order_lines: DataFrame) -> tuple[DataFrame, str]:
        # The last two sort keys let one customer's rows, including duplicates, span several files.
        enriched = order_lines.withColumns(
            {**derived_cols, "split": spark_partition_id()}
        )
        clustered = enriched.orderBy(
            "sale_month", "customer_id", "invoice_date", "split"
        ).drop("split")
        return count_rows_per_file(order_lines, landing), table.stage(
            clustered, ["sale_month"]
        )

    (source_counts, staged_dir), unreadable_files = run_skipping_unreadable_files(
        source_df, count_and_stage
    )
    schema = source_df.withColumns(derived_cols).schema
    staged_counts = (
        table.read_folders([staged_dir], schema)
        .groupBy(col("landed_file").alias("file_name"))
        .count()
    )
    if (
        mismatch := source_counts.join(staged_counts, "file_name", "full")
        .filter("NOT row_count <=> count")
        .first()
    ):
        raise DataQualityError(
            "{}: {} rows landed, but {} were stored".format(*mismatch)
        )
    table.commit([staged_dir], schema)
    report_table = VersionedTable(spark, f"{output}/files")
    report_table.replace(
        describe_parquet_files(
            list_input_files(source_df, landing, unreadable_files), source_counts
        )
    )
    return report_table.read()


def reconcile_file_counts(report: DataFrame, compacted: DataFrame) -> DataFrame:
    """Compare landed row counts with the compacted table's totals, per landed file and ``source_file``."""
    monthly_stats = compacted.groupBy(
        col("landed_file").alias("file_name"), "source_file", "sale_month"
    ).agg(
        count("*").alias("rows"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        sum_or_zero(line_total()).alias("amount"),
    )
    file_stats = monthly_stats.groupBy("file_name", "source_file").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("partition_count"),
        F.min("first").alias("first_invoice_date"),
        F.max("last").alias("last_invoice_date"),
        F.sum("amount").alias("total_amount"),
    )
    landed_counts = report.selectExpr("file_name", "row_count AS landed_rows")
    return file_stats.join(landed_counts, "file_name").select(
        "source_file", "landed_rows", *file_stats.columns[2:]
    )
