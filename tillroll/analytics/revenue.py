"""Revenue by geography and over time. Country names are cleaned after pre-aggregation, not per order line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, lead, to_date

from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import clean_text
from tillroll.functions.times import month_start
from tillroll.operators.calendar import fill_missing_days
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.countries import join_country_tiers


def compute_revenue_rollup(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Roll up revenue, line counts and exact customer counts by country, tier and region, with a grand total."""
    customer_totals = (
        clean_strict(lines)
        .groupBy("country", "customer_id")
        .agg(F.sum("total_price").alias("amount"), count("*").alias("sales"))
        .withColumn("country", clean_text("country"))
    )
    rollup_cols = ("world_region", "tier", "country")
    grain = """CASE WHEN grouping(world_region) = 1 THEN 'total'
                    WHEN grouping(tier) = 1 THEN 'region'
                    WHEN grouping(country) = 1 THEN 'tier'
                    ELSE 'country' END AS grain"""
    return (
        join_country_tiers(customer_totals, tiers, "normalized")
        .rollup(*rollup_cols)
        .agg(
            expr(grain),
            F.sum("amount").alias("revenue"),
            F.sum("sales").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .select("grain", *rollup_cols, "revenue", "line_count", "customer_count")
    )


def compute_rolling_revenue(lines: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per country, with 7-day, 28-day and running totals."""
    daily_revenue = (
        clean_strict(lines, "invoice_date", "country")
        .groupBy("country", to_date("invoice_date").alias("sale_date"))
        .agg(F.sum("total_price").alias("revenue"))
        .groupBy(clean_text("country").alias("country"), "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    country_window = Window.partitionBy("country").orderBy("sale_date")
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_to_date": Window.unboundedPreceding,
    }
    return fill_missing_days(daily_revenue, ["country"], "sale_date").withColumns(
        {
            name: F.sum("revenue").over(country_window.rowsBetween(start, 0))
            for name, start in frame_starts.items()
        }
    )


def compute_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price, entering-product and leaving-product effects.

    The volume effect is a product's change in units at its prior-month average price; the price effect is the
    residual. The four effects sum exactly to the revenue difference between the two months.
    """
    product_months = (
        clean_strict(lines, "invoice_date")
        .groupBy("stock_code", month_start("invoice_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("amount"))
        .selectExpr(
            "stock_code",
            """stack(2, month, 0L, NULL, units, amount, add_months(month, 1), units, amount, 0L, NULL)
               AS (sale_month, old_units, old, new_units, new)""",
        )
        .groupBy("stock_code", "sale_month")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("old_units", "old", "new_units", "new")
            )
        )
    )
    sold_in_both_months = expr("old_units > 0 AND new_units > 0")
    volume_effect = expr(
        "(old * 10000 * (new_units - old_units) DIV nullif(old_units, 0)) * 0.0001"
    )
    monthly_effects = product_months.groupBy("sale_month").agg(
        F.sum("old").alias("previous_revenue"),
        sum_or_zero(volume_effect, sold_in_both_months).alias("volume_effect"),
        sum_or_zero(col("new") - col("old") - volume_effect, sold_in_both_months).alias(
            "price_effect"
        ),
        sum_or_zero("new", expr("old_units = 0")).alias("entering_products"),
        sum_or_zero(-col("old"), expr("new_units = 0")).alias("leaving_products"),
        F.sum("new").alias("revenue"),
    )
    # Drop the first month, which has no baseline, and the extra month generated past the end of the data.
    month_window = Window.orderBy("sale_month")
    is_interior_month = (
        lag("sale_month").over(month_window).isNotNull()
        & lead("sale_month").over(month_window).isNotNull()
    )
    return (
        monthly_effects.withColumn("is_inner", is_interior_month)
        .filter("is_inner")
        .drop("is_inner")
    )
