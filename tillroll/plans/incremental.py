"""Incrementally update stored aggregates as new order lines arrive, without recomputing unchanged data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct, to_date

from tillroll.filesystem import require_path
from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import month_start
from tillroll.operators.calendar import date_partition_filter
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.metrics import ACCOUNT_KEY
from tillroll.plans.progress import compute_load_digests, find_new_digests
from tillroll.sinks.parquet import replace_parquet, overwrite_partitions
from tillroll.sinks.versioned import VersionedTable
from tillroll.workspace import materialize, scratch


def merge_customer_metrics(table: VersionedTable, lines: DataFrame) -> DataFrame:
    """Add lines to the stored customer metrics, and return the table. Earlier lines are never read.

    A batch is a calendar month of ``landed_at``, and may be submitted day by day in any order. The table records
    the days that it holds, so one that comes again is skipped, and refused if its lines are not the same.
    """
    applied = table.notes.get("landing_days", {})
    existing = table.read_if_present()
    new_digests = find_new_digests(
        compute_load_digests(lines, to_date("landed_at"), "landed_at"), applied
    )
    if existing is not None and not new_digests:
        return existing
    batched_lines = lines.withColumns(
        {"landing_day": to_date("landed_at"), "batch": month_start("landed_at")}
    )
    new_sales = clean_strict(batched_lines).filter(
        date_partition_filter("landing_day", map(date.fromisoformat, new_digests))
    )
    increments = new_sales.selectExpr(
        *ACCOUNT_KEY,
        "total_price AS monetary",
        "1L AS frequency",
        "invoice_date AS last_purchase",
        "batch AS first_batch",
        "batch AS last_batch",
    )
    merged = (
        (increments if existing is None else increments.unionByName(existing))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("monetary").alias("monetary"),
            F.sum("frequency").alias("frequency"),
            F.max("last_purchase").alias("last_purchase"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    table.replace(merged, landing_days={**applied, **new_digests})
    return table.read()


def is_late_arrival() -> Column:
    """Return whether a line landed more than one calendar day after the sale, missing its nightly build."""
    return expr("datediff(date(landed_at), date(invoice_date)) > 1")


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales by day and country. ``first_revenue`` excludes late-arriving lines."""
    is_late = is_late_arrival()
    totals = (
        clean_strict(lines, "invoice_date")
        .groupBy(to_date("invoice_date").alias("sale_date"), "country")
        .agg(
            count("*").alias("line_count"),
            F.sum("total_price").alias("revenue"),
            sum_or_zero("total_price", ~is_late).alias("first_revenue"),
            count_if(is_late).alias("late_lines"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return totals.withColumn("sale_month", month_start("sale_date"))


def build_daily_revenue(lines: DataFrame, output: str) -> DataFrame:
    """Rebuild the daily revenue table from on-time sales, partitioned by ``sale_month``."""
    return replace_parquet(
        compute_daily_revenue(lines.filter(~is_late_arrival())), output, ["sale_month"]
    )


def get_late_sale_date_range(lines: DataFrame) -> tuple[date, date] | None:
    """Return the earliest and latest sale dates of late-arriving sales, or None if there are none."""
    sale_date = to_date("invoice_date")
    first, last = (
        clean_strict(lines)
        .filter(is_late_arrival())
        .agg(F.min(sale_date), F.max(sale_date))
        .first()
    )
    return None if first is None else (first, last)


@scratch()
def backfill_daily_revenue(
    lines: DataFrame, output: str, first: date, last: date
) -> DataFrame:
    """Recompute daily revenue from ``first`` through ``last``, including late arrivals, and return the table.

    Only the affected month partitions are overwritten, and their days outside the range are preserved, so the
    backfill is idempotent.
    """
    spark = lines.sparkSession
    require_path(spark, output)
    range_clause = f"BETWEEN DATE'{first}' AND DATE'{last}'"
    recomputed = compute_daily_revenue(
        lines.filter(f"date(invoice_date) {range_clause}")
    )
    existing = spark.read.schema(recomputed.schema).parquet(output)
    existing = existing.filter(
        f"sale_month BETWEEN DATE'{first.replace(day=1)}' AND DATE'{last}'"
    )
    merged = materialize(
        recomputed.unionByName(existing.filter(f"sale_date NOT {range_clause}"))
    )
    return overwrite_partitions(merged, output, ["sale_month"])


def drop_redelivered_invoices(lines: DataFrame) -> DataFrame:
    """Keep only each invoice's first delivery, preserving legitimate duplicate lines within it.

    The lookup contains only the few redelivered invoices, which avoids shuffling the lines of other invoices.
    """
    delivery_key = struct("landed_at", "source_file")
    deliveries = (
        lines.filter("invoice_no IS NOT NULL")
        .select("invoice_no", "landed_at", "source_file")
        .distinct()
    )
    redelivered_invoices = (
        deliveries.groupBy("invoice_no")
        .agg(F.min(delivery_key).alias("first"), count("*").alias("deliveries"))
        .filter("deliveries > 1")
        .selectExpr(
            "invoice_no",
            "first.landed_at AS first_landed_at",
            "first.source_file AS first_file",
        )
    )
    is_redelivery = expr("landed_at != first_landed_at OR source_file != first_file")
    return Lookup(redelivered_invoices).remove_from(
        lines, ["invoice_no"], is_redelivery
    )
