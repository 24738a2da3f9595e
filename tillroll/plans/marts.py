"""Country performance and country tier analysis marts.

Staging uppercases country names for products but leaves them as entered for customers and the lookup table.
``exact`` matching therefore joins only countries that are already uppercase, such as USA; it exists to reproduce
marts that were built that way. ``normalized``, the default, normalizes the join key on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tillroll.functions.keys import surrogate_key
from tillroll.functions.money import rounded_mean
from tillroll.operators.countries import (
    CountryMatch,
    country_key,
    deduplicate_country_tiers,
)
from tillroll.plans.staging import get_load_key_columns

COUNTRY_TIERS = "country_tiers"
COUNTRY_PERFORMANCE = "country_performance"
COUNTRY_TIER_ANALYSIS = "country_tier_analysis"


def country_customer_metrics(
    customers: DataFrame, match: CountryMatch = "normalized"
) -> DataFrame:
    """Compute the staged customer count, average spend and average order frequency per load and country.

    Staging deduplicates customers, so a distinct count is unnecessary.
    """
    return customers.groupBy(*get_load_key_columns(customers), country_key(match)).agg(
        count("customer_id").alias("customer_count"),
        rounded_mean("monetary").alias("avg_customer_spend"),
        rounded_mean("frequency").alias("avg_order_frequency"),
    )


def country_performance(
    products: DataFrame, customers: DataFrame, match: CountryMatch = "normalized"
) -> DataFrame:
    """Each country's top staged product with its customer metrics, which are null without customers."""
    load_keys = get_load_key_columns(products)
    top_products = products.filter("product_rank = 1")
    return top_products.join(
        country_customer_metrics(customers, match), [*load_keys, "country"], "left"
    ).select(
        *load_keys,
        surrogate_key("country", "description").alias("row_id"),
        "country",
        col("description").alias("top_product"),
        "total_revenue",
        "customer_count",
        "avg_customer_spend",
        "avg_order_frequency",
    )


def country_tier_analysis(
    performance: DataFrame, tiers: DataFrame, match: CountryMatch = "normalized"
) -> DataFrame:
    """Enrich :func:`country_performance` with tier and world region, which are null for unmatched countries."""
    return performance.join(
        deduplicate_country_tiers(tiers, match), "country", "left"
    ).select(
        *get_load_key_columns(performance),
        "country",
        "top_product",
        "total_revenue",
        "tier",
        "customer_count",
        "world_region",
        "avg_customer_spend",
    )


def sort_by_revenue(mart: DataFrame) -> DataFrame:
    """Sort a mart by descending revenue, then country, for storage and display."""
    return mart.orderBy(desc("total_revenue"), "country")
