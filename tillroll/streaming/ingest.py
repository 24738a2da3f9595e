"""Ingest order lines from the landing zone into append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, lit, to_date

from tillroll.operators.calendar import collect_distinct_dates, date_partition_filter
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.repeats import deduplicate_by_day
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.tables import LINE_TYPES
from tillroll.streaming.landing import Landing
from tillroll.workspace import materialize


def clean_on_arrival(landing: Landing, output: str) -> DataFrame:
    """Append each incoming file's sales exactly once to the Parquet table ``<output>/sales``, and return it."""
    sales = clean_strict(landing.lines())
    sales_path = f"{output}/sales"
    landing.run(sales.writeStream.format("parquet").option("path", sales_path), output)
    return landing.spark.read.schema(sales.schema).parquet(sales_path)


def pass_distinct_lines(landing: Landing, output: str) -> DataFrame:
    """Append each distinct line once, however late its duplicates arrive, and return the table.

    The table itself serves as the deduplication state. Streaming ``dropDuplicates`` would keep a second copy of
    every line in state indefinitely, and would send all duplicates of a line to a single task. Each batch needs one
    shuffle, which co-locates its duplicates with potentially matching stored lines and clusters the rows by date.
    """
    table = VersionedTable(landing.spark, output)

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.withColumn("is_new", lit(True))
        existing_lines = table.read_if_present()
        if existing_lines is not None:
            batch_lookup = Lookup(candidates)
            same_day_lines = existing_lines.filter(
                date_partition_filter(
                    "sale_date",
                    collect_distinct_dates(batch_lookup.frame, col("sale_date")),
                )
            )
            possible_matches, _ = batch_lookup.sieve(same_day_lines, list(LINE_TYPES))
            candidates = batch_lookup.frame.unionByName(
                materialize(possible_matches).withColumn("is_new", lit(False))
            )
        # An existing line takes precedence over its incoming duplicates.
        deduplicated = deduplicate_by_day(
            candidates, "sale_date", list(LINE_TYPES), [asc("is_new")]
        )
        table.append(
            deduplicated.filter("is_new").drop("is_new"),
            ["sale_date"],
            gather=False,
            batch=batch_id,
        )

    lines = landing.lines().select(
        *LINE_TYPES, to_date("invoice_date").alias("sale_date")
    )
    landing.feed(lines, table, append_new_lines)
    return table.read().drop("sale_date")
