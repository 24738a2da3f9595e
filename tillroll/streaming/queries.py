"""Entry points for the streaming jobs, each taking a Spark session and a data directory.

Each uses the files of the ``order_lines`` table as its landing zone, runs in a temporary workspace until
all files have been processed, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming import cancellations, ingest, sessions, totals
from tillroll.streaming.landing import Landing
from tillroll.workspace import create_temp_output_path


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and ingest each incoming file exactly once, and return the sales table."""
    return cast_decimals_to_double(
        ingest.clean_on_arrival(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order lines, regardless of how often or how late duplicates arrive."""
    return cast_decimals_to_double(
        ingest.pass_distinct_lines(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer metrics, kept current as files land."""
    return cast_decimals_to_double(
        totals.keep_customer_metrics(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard of each country's top five products, with the country's tier."""
    tiers = read_table(spark, data_dir, "country_tiers")
    return cast_decimals_to_double(
        totals.keep_product_board(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark), tiers
        )
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country and hour of sale, with late-arriving lines aggregated separately."""
    return cast_decimals_to_double(
        totals.keep_hourly_revenue(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current data quality status of each incoming order file."""
    return totals.keep_file_verdicts(
        _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's closely spaced orders into purchase sessions."""
    return cast_decimals_to_double(
        sessions.keep_customer_sessions(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def stream_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are cancelled by a matching return within 24 hours."""
    return cast_decimals_to_double(
        cancellations.spot_cancellations(
            _create_landing_zone(spark, data_dir), create_temp_output_path(spark)
        )
    )


def _create_landing_zone(spark: SparkSession, data_dir: str) -> Landing:
    # A streaming source's literal path must be a directory, whereas a glob also matches a single-file table.
    return Landing(spark, table_path(data_dir, "{order_lines}"))
