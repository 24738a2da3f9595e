"""Entry points that run each model from a Spark session and a data directory.

The cutoffs hold out the end of the trading year, so every forecast can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.queries import REPORT_DATE
from tillroll.functions.money import cast_decimals_to_double
from tillroll.learning import anomalies, demand, offers, outlook, segments
from tillroll.sources.tables import read_table

LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 2)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return cast_decimals_to_double(
        segments.assign_rfm_segments(
            read_table(spark, data_dir, "order_lines"), REPORT_DATE
        )
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying nothing in the last quarter."""
    return outlook.churn_scores(
        read_table(spark, data_dir, "order_lines"), LAST_QUARTER
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend in the last quarter."""
    return cast_decimals_to_double(
        outlook.spend_forecast(read_table(spark, data_dir, "order_lines"), LAST_QUARTER)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the last quarter."""
    return offers.product_offers(
        read_table(spark, data_dir, "order_lines"), LAST_QUARTER
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units sold per product for each of the last four weeks."""
    return demand.demand_forecast(
        read_table(spark, data_dir, "order_lines"), LAST_FOUR_WEEKS
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices for review by how far they exceed their customer and country baselines."""
    return cast_decimals_to_double(
        anomalies.score_invoice_anomalies(read_table(spark, data_dir, "order_lines"))
    )
