"""Unified customer view across the web, marketplace, archive and store channels."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank

from tillroll.functions.money import sum_or_zero
from tillroll.operators.cleaning import clean_strict
from tillroll.plans.staging import deduplicate_accounts


def summarize_customer_channels(
    web_df: DataFrame,
    marketplace_df: DataFrame,
    archive_df: DataFrame,
    customer_loads_df: DataFrame,
) -> DataFrame:
    """Return spend per channel, number of channels used and latest purchase time for each known customer.

    The first three inputs are order lines. Each store load is a snapshot of a customer's cumulative totals, so only
    the customer's latest load is used, deduplicated to one row per country. An account missing from that load has
    changed country or spelling and is not carried forward. Channels are unioned and aggregated once to avoid joins.
    """
    latest_first = Window.partitionBy("customer_id").orderBy(desc("load_date"))
    accounts_df = (
        deduplicate_accounts(customer_loads_df)
        .withColumn("age", rank().over(latest_first))
        .filter("age = 1")
    )
    channel_dfs = {
        channel: clean_strict(lines_df).select(
            "customer_id", "total_price", "invoice_date"
        )
        for channel, lines_df in {
            "web": web_df,
            "marketplace": marketplace_df,
            "archive": archive_df,
        }.items()
    }
    channel_dfs["store"] = accounts_df.select(
        "customer_id", "monetary", "last_purchase"
    )
    purchases_df = reduce(
        DataFrame.union,
        (df.withColumn("channel", lit(name)) for name, df in channel_dfs.items()),
    )
    return purchases_df.groupBy("customer_id").agg(
        *(
            sum_or_zero("total_price", col("channel") == name).alias(f"{name}_spend")
            for name in channel_dfs
        ),
        sum_or_zero("total_price").alias("total_spend"),
        expr(
            " + ".join(f"int(bool_or(channel = '{name}'))" for name in channel_dfs)
        ).alias("channel_count"),
        F.max("invoice_date").alias("last_purchase"),
    )
