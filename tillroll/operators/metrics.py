"""The two results that everything else is built on: customer metrics and the product ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, create_map, lit, try_element_at

from tillroll.functions.money import line_total, round_money
from tillroll.operators.ranking import nulls_last_order, top_n_per_group

ACCOUNT_KEY = ("customer_id", "country")
PRODUCT_KEY = ("country", "stock_code", "description")
TOP_PRODUCTS = 5

# Customer tier by country, and the strict flow's default for unmapped countries.
CUSTOMER_TIERS = {"United Kingdom": "High", "Germany": "Medium", "France": "Low"}
UNKNOWN_TIER = "Unknown"


def customer_tier(default: str | None = None) -> Column:
    """Map the ``country`` column to its tier by exact match. With three entries, a map literal avoids a join."""
    tiers = create_map(*(lit(text) for pair in CUSTOMER_TIERS.items() for text in pair))
    return coalesce(try_element_at(tiers, "country"), lit(default))


def compute_customer_metrics(
    order_lines: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Compute total spend, line count and latest purchase time per customer and country."""
    return order_lines.groupBy(*ACCOUNT_KEY, *extra_group_cols).agg(
        F.sum(line_total()).alias("monetary"),
        count("*").alias("frequency"),
        F.max("invoice_date").alias("last_purchase"),
    )


def compute_product_revenue(order_lines: DataFrame, rounded: bool) -> DataFrame:
    """Compute revenue, optionally rounded to cents, and line count per country, stock code and description."""
    revenue = F.sum(line_total())
    return order_lines.groupBy(*PRODUCT_KEY).agg(
        (round_money(revenue) if rounded else revenue).alias("total_revenue"),
        count("*").alias("order_count"),
    )


def rank_products(revenue_df: DataFrame) -> DataFrame:
    """Return each country's top five rows of :func:`compute_product_revenue`; code and description break ties."""
    order_by = nulls_last_order("-total_revenue", "stock_code", "description")
    return top_n_per_group(
        revenue_df, ["country"], order_by, TOP_PRODUCTS, "revenue_rank"
    )


def get_top_products(order_lines: DataFrame, strict: bool) -> DataFrame:
    """Return each country's top five products by revenue, with the country's customer tier.

    The strict flow ranks by revenue rounded to cents and gives unmapped countries the tier ``Unknown``; the basic
    flow does neither.
    """
    tier = customer_tier(UNKNOWN_TIER if strict else None).alias("customer_tier")
    ranked = rank_products(compute_product_revenue(order_lines, rounded=strict))
    return ranked.select(
        *PRODUCT_KEY, tier, "total_revenue", "order_count", "revenue_rank"
    )
