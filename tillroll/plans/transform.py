"""Transformation: from order lines to the stored product ranking, customer metrics and sales table.

Cleaning twice changes nothing, so each job accepts raw lines as well as ingested ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillroll.filesystem import require_disjoint_paths
from tillroll.functions.money import round_money
from tillroll.functions.times import month_start
from tillroll.operators.cleaning import clean_basic, clean_strict
from tillroll.operators.countries import join_country_tiers
from tillroll.operators.gates import (
    EXPECTED_CUSTOMERS,
    EXPECTED_LINES,
    EXPECTED_PRODUCTS,
    check_row_count,
)
from tillroll.operators.metrics import (
    UNKNOWN_TIER,
    compute_customer_metrics,
    customer_tier,
    get_top_products,
)
from tillroll.session import run_concurrently
from tillroll.sinks.parquet import replace_parquet
from tillroll.sources.lookups import read_country_tiers
from tillroll.sources.tables import read_lines
from tillroll.workspace import materialize_with_metrics, scratch

# How long the ranking job waits for input from a concurrent ingestion job.
INPUT_WAIT_SECONDS = 120


def store_top_products(
    spark: SparkSession,
    source: str,
    output: str,
    wait_seconds: float = INPUT_WAIT_SECONDS,
) -> DataFrame:
    """Apply basic cleaning and overwrite ``output`` with the top five products per country."""
    require_disjoint_paths(spark, source, output)
    lines = clean_basic(read_lines(spark, source, wait_seconds))
    return replace_parquet(get_top_products(lines, strict=False), output)


def store_customer_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Replace the stored customer metrics, biggest spenders first, after basic cleaning."""
    require_disjoint_paths(spark, source, output)
    return _write_sorted_by_spend(
        compute_customer_metrics(clean_basic(read_lines(spark, source))), output
    )


@scratch()
def transform_strict(
    spark: SparkSession, source: str, products_output: str, customers_output: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the stored product ranking and customer metrics, after strict cleaning.

    Neither is touched unless the sales and both results pass their row-count gates.
    """
    require_disjoint_paths(spark, source, products_output, customers_output)
    sales = clean_strict(read_lines(spark, source))
    (products, product_stats), (customers, customer_stats) = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            get_top_products(sales, strict=True), rows=count("*")
        ),
        lambda: materialize_with_metrics(
            compute_customer_metrics(sales), rows=count("*"), sales=F.sum("frequency")
        ),
    )
    check_row_count(customer_stats["sales"] or 0, "sales", EXPECTED_LINES)
    check_row_count(product_stats["rows"], "product ranking", EXPECTED_PRODUCTS)
    check_row_count(customer_stats["rows"], "customer metrics", EXPECTED_CUSTOMERS)
    stored_products, stored_customers = run_concurrently(
        spark,
        lambda: replace_parquet(products, products_output),
        lambda: _write_sorted_by_spend(customers, customers_output),
    )
    return stored_products, stored_customers


def store_tiered_sales(
    spark: SparkSession, source: str, output: str, lookup: str | None = None
) -> DataFrame:
    """Overwrite ``output`` with sales and both country-based tiers, partitioned by month for partition pruning.

    Order lines arrive roughly in time order, so each task writes to few partitions and no shuffle is needed.
    """
    require_disjoint_paths(spark, source, output)
    sales = clean_strict(read_lines(spark, source)).select(
        month_start("invoice_date").alias("sale_month"),
        "invoice_no",
        "stock_code",
        "customer_id",
        "country",
        round_money("total_price").alias("total_price"),
        customer_tier(UNKNOWN_TIER).alias("customer_tier"),
    )
    tiered_sales = join_country_tiers(sales, read_country_tiers(spark, lookup), "exact")
    return replace_parquet(tiered_sales, output, partition_by=["sale_month"])


def _write_sorted_by_spend(metrics: DataFrame, output: str) -> DataFrame:
    return replace_parquet(
        metrics.orderBy(desc("monetary"), "customer_id", "country"), output
    )
