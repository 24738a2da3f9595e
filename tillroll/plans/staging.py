"""Staging models that clean the two warehouse sources for the data tests and marts.

A source contains either a single load or multiple loads identified by a ``load_date`` column. When that column
is present, all staging and downstream models process each load separately.
"""

from pyspark.sql import DataFrame

from tillroll.functions.money import round_money
from tillroll.functions.text import clean_text
from tillroll.operators.metrics import ACCOUNT_KEY
from tillroll.operators.ranking import nulls_last_order, keep_best_row

STAGED_PRODUCTS = "stg_product_revenue"
STAGED_CUSTOMERS = "stg_customer_rfm"


def get_load_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a load: ``load_date`` if present, otherwise an empty list."""
    return [name for name in df.columns if name == "load_date"]


def stage_products(products: DataFrame) -> DataFrame:
    """Clean text columns, round revenue and rename the rank to ``product_rank``. Rows are not deduplicated."""
    cleaned_columns = {
        "country": clean_text("country"),
        "description": clean_text("description"),
        "total_revenue": round_money("total_revenue"),
    }
    return products.withColumns(cleaned_columns).withColumnRenamed(
        "revenue_rank", "product_rank"
    )


def stage_customers(customers: DataFrame) -> DataFrame:
    """Round spend to cents and deduplicate customers. Duplicate rows are dropped, not aggregated."""
    return deduplicate_customers(
        customers.withColumn("monetary", round_money("monetary"))
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the highest-spend row per load and customer.

    Ties are broken by latest purchase, then country in ascending order, then highest frequency.
    """
    sort_order = nulls_last_order(
        "-monetary", "-last_purchase", "country", "-frequency"
    )
    return keep_best_row(
        customers, [*get_load_key_columns(customers), "customer_id"], sort_order
    )


def deduplicate_accounts(customers: DataFrame) -> DataFrame:
    """Keep the highest-spend row per load, customer and country, excluding null customer IDs.

    Ties are broken by latest purchase, then highest frequency.
    """
    sort_order = nulls_last_order("-monetary", "-last_purchase", "-frequency")
    return keep_best_row(
        customers.filter("customer_id IS NOT NULL"),
        [*get_load_key_columns(customers), *ACCOUNT_KEY],
        sort_order,
    )
