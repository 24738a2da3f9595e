"""Streaming aggregates updated as new files arrive. Each job returns its stored result when it stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tillroll.filesystem import escape_glob
from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import hour_start
from tillroll.operators.cleaning import clean_strict, is_sale
from tillroll.operators.countries import deduplicate_country_tiers
from tillroll.operators.metrics import (
    ACCOUNT_KEY,
    PRODUCT_KEY,
    compute_customer_metrics,
    compute_product_revenue,
    rank_products,
)
from tillroll.sinks.keyed import MergeOnReadTable
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.deliveries import list_input_files, run_skipping_unreadable_files
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.landing import Landing
from tillroll.workspace import materialize

# An order line that arrives more than this many hours after its invoice date counts as late.
LATE_AFTER_HOURS = 72

# A file with fewer valid sales than this gets the status 'low'.
EXPECTED_FILE_SALES = 100


def keep_customer_metrics(landing: Landing, output: str) -> DataFrame:
    """Maintain total spend, sales count and latest purchase per customer and country."""
    return _upsert_streaming_totals(
        landing,
        compute_customer_metrics(clean_strict(landing.lines())),
        ACCOUNT_KEY,
        output,
    )


def keep_hourly_revenue(landing: Landing, output: str) -> DataFrame:
    """Maintain sales count and revenue per event-time hour and country, aggregating late lines separately."""
    is_late = _is_late()
    hourly_revenue_df = (
        clean_strict(landing.lines(), "invoice_date")
        .groupBy(hour_start("invoice_date").alias("window_start"), "country")
        .agg(
            count_if(~is_late).alias("line_count"),
            sum_or_zero("total_price", ~is_late).alias("revenue"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero("total_price", is_late).alias("late_revenue"),
        )
    )
    return _upsert_streaming_totals(
        landing, hourly_revenue_df, ["window_start", "country"], output
    )


def keep_file_verdicts(landing: Landing, output: str) -> DataFrame:
    """Maintain data quality counts and a status per source file, tolerating invalid rows and corrupt files.

    An input file that cannot be fully read contributes no order lines. It is instead recorded under its own file
    name with the status ``unreadable``.
    """
    quality_table = MergeOnReadTable(landing.spark, output, ["source_file"])
    status_sql = f"""CASE WHEN row_count = 0 THEN 'unreadable' WHEN kept_rows = 0 THEN 'empty'
                      WHEN kept_rows < {EXPECTED_FILE_SALES} THEN 'low' ELSE 'ok' END"""

    def upsert_file_quality(files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in files_df.collect()]
        source_df = landing.spark.read.schema(SCHEMAS["order_lines"]).parquet(*paths)
        counts_df, unreadable_files = run_skipping_unreadable_files(
            source_df,
            lambda lines_df: materialize(_compute_file_quality_counts(lines_df)),
        )
        unreadable_df = list_input_files(
            source_df, landing.path, unreadable_files
        ).filter("NOT is_readable")
        counts_df = counts_df.unionByName(
            unreadable_df.selectExpr("file_name AS source_file"),
            allowMissingColumns=True,
        )
        if (existing_df := quality_table.read_if_present()) is not None:
            file_names_df = counts_df.selectExpr("source_file AS name")
            counts_df = counts_df.union(
                existing_df.drop("status").join(
                    file_names_df, expr("source_file <=> name"), "semi"
                )
            )
        sum_exprs = (sum_or_zero(name).alias(name) for name in counts_df.columns[2:])
        totals_df = counts_df.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at"), *sum_exprs
        )
        quality_table.upsert(totals_df.withColumn("status", expr(status_sql)), batch_id)

    landing.feed(landing.files(), quality_table, upsert_file_quality)
    return quality_table.read()


def _compute_file_quality_counts(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        count("*").alias("row_count"),
        count_if(is_sale()).alias("kept_rows"),
        expr("count_if(customer_id IS NULL) AS null_customers"),
        expr("count_if(invoice_date IS NULL) AS null_dates"),
        expr("count_if(quantity <= 0) AS bad_quantities"),
        expr("count_if(unit_price <= 0) AS bad_prices"),
        count_if(_is_late()).alias("late_rows"),
    )


def keep_product_board(landing: Landing, output: str, tiers: DataFrame) -> DataFrame:
    """Maintain each country's top five products by revenue, with the country's tier.

    Revenue never decreases, so a product outside the leaderboard cannot enter it without a sale in the current
    micro-batch. It is therefore enough to rank the previous leaderboard together with the updated totals.
    """
    leaderboard_table = VersionedTable(landing.spark, output)
    country_tiers_df = deduplicate_country_tiers(tiers, "exact")

    def update_leaderboard(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = updates_df
        existing_df = leaderboard_table.read_if_present()
        if existing_df is not None:
            candidates_df = (
                updates_df.union(existing_df.select(*updates_df.columns))
                .groupBy(*PRODUCT_KEY)
                .agg(
                    F.max("total_revenue").alias("total_revenue"),
                    F.max("order_count").alias("order_count"),
                )
            )
        ranked_df = rank_products(candidates_df).join(
            country_tiers_df, "country", "left"
        )
        columns = (
            "country",
            "revenue_rank",
            "stock_code",
            "description",
            "tier",
            "total_revenue",
            "order_count",
        )
        leaderboard_table.replace(ranked_df.select(*columns), batch=batch_id)

    landing.feed(
        compute_product_revenue(clean_strict(landing.lines()), rounded=True),
        leaderboard_table,
        update_leaderboard,
    )
    return leaderboard_table.read()


def _is_late() -> Column:
    return expr(f"landed_at > invoice_date + INTERVAL {LATE_AFTER_HOURS} HOURS")


def _upsert_streaming_totals(
    landing: Landing, totals_df: DataFrame, key_columns: Sequence[str], output: str
) -> DataFrame:
    table = MergeOnReadTable(landing.spark, output, key_columns)
    landing.feed(totals_df, table, table.upsert)
    return table.read()
