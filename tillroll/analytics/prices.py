"""Product price history and price outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, to_date, when

from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.scans import exact_quantiles


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily price, taking the higher price on ties."""
    daily_prices = (
        clean_strict(lines, "invoice_date", "stock_code")
        .groupBy("stock_code", to_date("invoice_date").alias("day"), "unit_price")
        .agg(count("*").alias("sales"), F.sum("quantity").alias("units"))
        .groupBy("stock_code", "day")
        .agg(
            expr("max(struct(sales, unit_price)).unit_price AS unit_price"),
            F.sum("units").alias("units"),
        )
    )
    product_window = Window.partitionBy("stock_code")
    price_changed = (
        ~lag("unit_price")
        .over(product_window.orderBy("day"))
        .eqNullSafe(col("unit_price"))
    )
    periods = (
        daily_prices.withColumn("changed_on", when(price_changed, col("day")))
        .withColumn(
            "valid_from", F.max("changed_on").over(product_window.orderBy("day"))
        )
        .groupBy("stock_code", "valid_from", "unit_price")
        .agg(count("*").alias("selling_days"), F.sum("units").alias("units"))
    )
    valid_to = (
        lead("valid_from").over(product_window.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select(
        "stock_code", "valid_from", valid_to, "unit_price", "selling_days", "units"
    )


def price_outliers(
    lines: DataFrame, factor: int = 10, min_sales: int = 10
) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below their product's median price."""
    sales = clean_strict(lines, "stock_code").select(
        "invoice_no", "stock_code", "quantity", "unit_price"
    )
    histogram = sales.groupBy("stock_code", "unit_price").count()
    medians = exact_quantiles(
        histogram,
        ["stock_code"],
        "unit_price",
        "count",
        {"usual_price": Fraction(1, 2)},
    )
    median_lookup = Lookup(medians.filter(col("count") >= min_sales).drop("count"))
    is_outlier = expr(
        f"unit_price >= usual_price * {factor} OR unit_price * {factor} <= usual_price"
    )
    return median_lookup.attach(
        sales, ["stock_code"], "inner", condition=is_outlier
    ).selectExpr(
        "*",
        "IF(unit_price > usual_price, 'high', 'low') AS direction",
        "quantity * (unit_price - usual_price) AS revenue_effect",
    )
