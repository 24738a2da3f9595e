"""Audits of the warehouse's product and customer loads for data quality issues that staging would mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tillroll.functions.money import round_money
from tillroll.operators import rules
from tillroll.plans.model_tests import customer_rules, product_rules


def find_source_failures(
    product_loads_df: DataFrame, customer_loads_df: DataFrame
) -> DataFrame:
    """Return one row per source row and violated rule, checked before staging drops or cleans the row."""
    products_df = product_loads_df.withColumn(
        "total_revenue", round_money("total_revenue")
    )
    customers_df = customer_loads_df.withColumn("monetary", round_money("monetary"))
    product_failures_df = rules.list_failures(
        products_df, product_rules("revenue_rank")
    )
    customer_failures_df = rules.list_failures(customers_df, customer_rules())
    failure_cols = ("column_name", "test_name", "bad_value")
    return product_failures_df.selectExpr(
        "'product_loads' AS table_name",
        "load_date",
        "country",
        "NULL AS customer_id",
        "stock_code",
        *failure_cols
    ).union(
        customer_failures_df.selectExpr(
            "'customer_loads'",
            "load_date",
            "country",
            "customer_id",
            "NULL",
            *failure_cols
        )
    )


def duplicate_customer_keys(customer_loads_df: DataFrame) -> DataFrame:
    """Find duplicate customer IDs within each load and the spend that deduplication drops."""
    non_null_df = customer_loads_df.filter("customer_id IS NOT NULL")
    distinct_rows_df = non_null_df.groupBy(*non_null_df.columns).agg(
        count("*").alias("copies")
    )
    return (
        distinct_rows_df.groupBy("load_date", "customer_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("country").alias("country_count"),
            F.max("monetary").alias("kept_monetary"),
            expr("sum(monetary) - max(monetary) AS dropped_monetary"),
        )
        .filter("row_count > 1")
    )
