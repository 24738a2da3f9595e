"""Named analytics queries, each taking a Spark session and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    baskets,
    channels,
    customers,
    prices,
    products,
    returns,
    revenue,
    sampling,
)
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import metrics
from tillroll.operators.cleaning import clean_strict
from tillroll.sources.nanoseconds import read_with_microsecond_timestamps
from tillroll.sources.order_records import parse_records, read_records, get_valid_lines
from tillroll.sources.tables import read_table, table_path
from tillroll.workspace import materialize, create_temp_output_path

# Reference date for recency: the first day after the trading year.
REPORT_DATE = date(2025, 1, 1)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return cast_decimals_to_double(customers.get_top_spenders(_lines(spark, data_dir)))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(_lines(spark, data_dir), REPORT_DATE)
    )


def spend_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter customer transitions between spend bands."""
    return cast_decimals_to_double(
        customers.compute_spend_band_migration(_lines(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return cast_decimals_to_double(customers.cohort_retention(_lines(spark, data_dir)))


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month."""
    return customers.compute_customer_growth(_lines(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase interval statistics and the expected next order date for each repeat customer."""
    return customers.compute_purchase_gaps(_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice totals with an order sequence number and running spend per customer."""
    return cast_decimals_to_double(
        customers.compute_invoice_totals(_lines(spark, data_dir))
    )


def customer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's spend by channel: web, marketplace, legacy archive and stores."""
    marketplace = get_valid_lines(
        materialize(
            parse_records(read_records(spark, table_path(data_dir, "order_csv")))
        )
    )
    archive = read_with_microsecond_timestamps(
        spark, table_path(data_dir, "legacy_lines")
    )
    stores = read_table(spark, data_dir, "customer_loads")
    return cast_decimals_to_double(
        channels.summarize_customer_channels(
            _lines(spark, data_dir), marketplace, archive, stores
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and exact customer counts by country, tier and region, with a grand total."""
    tiers = read_table(spark, data_dir, "country_tiers")
    return cast_decimals_to_double(
        revenue.compute_revenue_rollup(_lines(spark, data_dir), tiers)
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per country, with rolling and running totals."""
    return cast_decimals_to_double(
        revenue.compute_rolling_revenue(_lines(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price and assortment effects."""
    return cast_decimals_to_double(
        revenue.compute_revenue_bridge(_lines(spark, data_dir))
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded revenue and sale count per product and country, without ranking."""
    return cast_decimals_to_double(
        metrics.compute_product_revenue(
            clean_strict(_lines(spark, data_dir)), rounded=True
        )
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per country and month, with their prior-month rank and revenue."""
    return cast_decimals_to_double(
        products.get_monthly_top_products(_lines(spark, data_dir))
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(
        products.classify_products_abc(_lines(spark, data_dir))
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code, with a surrogate key and its most frequent description."""
    return products.build_product_dimension(_lines(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions into families, with total revenue per family."""
    return cast_decimals_to_double(
        products.find_product_families(_lines(spark, data_dir))
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue net of returns and its return rate."""
    return cast_decimals_to_double(returns.compute_net_revenue(_lines(spark, data_dir)))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return."""
    return returns.match_returns(_lines(spark, data_dir))


def uncovered_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned units not covered by prior purchases, per customer and product."""
    return returns.find_uncovered_returns(_lines(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each product's most frequent daily price."""
    return cast_decimals_to_double(prices.build_price_history(_lines(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced at least an order of magnitude from their product's median price."""
    return cast_decimals_to_double(prices.price_outliers(_lines(spark, data_dir)))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least three times, with confidence and lift."""
    return baskets.product_pairs(_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(_lines(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products bought on the same invoice."""
    return baskets.find_frequent_itemsets(_lines(spark, data_dir))


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% customer sample and return a summary per sampled customer."""
    return sampling.describe_sample(
        sampling.write_customer_sample(
            _lines(spark, data_dir), create_temp_output_path(spark)
        )
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")
