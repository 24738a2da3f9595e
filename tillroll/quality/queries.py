"""Entry points for the data tests and audits, each taking a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.model_tests import run_model_tests
from tillroll.plans.staging import stage_customers, stage_products
from tillroll.quality import files, lines, loads, profiles
from tillroll.sources.order_records import read_records
from tillroll.sources.tables import SCHEMAS, read_parquet, read_table, table_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 15 data tests on the staged products and customers of every load."""
    products_df = stage_products(read_table(spark, data_dir, "product_loads"))
    customers_df = stage_customers(read_table(spark, data_dir, "customer_loads"))
    return run_model_tests(products_df, customers_df)


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that violate a null, length or range rule."""
    return loads.find_source_failures(
        read_table(spark, data_dir, "product_loads"),
        read_table(spark, data_dir, "customer_loads"),
    )


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs within each load and the spend that staging drops when deduplicating them."""
    return cast_decimals_to_double(
        loads.duplicate_customer_keys(read_table(spark, data_dir, "customer_loads"))
    )


def per_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file has data and the required columns."""
    return files.summarize_csv_files(spark, table_path(data_dir, "order_csv"))


def csv_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return files.infer_schemas(read_records(spark, table_path(data_dir, "order_csv")))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, incomplete row count and columns of each retail table."""
    return profiles.table_summary(
        {name: read_parquet(spark, table_path(data_dir, name)) for name in SCHEMAS}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, distinct and blank counts and min/max lengths for each column of the raw order lines."""
    return profiles.column_profile(read_table(spark, data_dir, "order_lines"))


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate counts and verdicts for order lines before cleaning and after basic and strict cleaning."""
    return lines.gate_report(read_parquet(spark, table_path(data_dir, "order_lines")))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly line counts and amounts dropped by each cleaning rule."""
    return cast_decimals_to_double(
        lines.cleaning_losses(read_table(spark, data_dir, "order_lines"))
    )


def variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-customer metrics between the basic and strict pipelines."""
    return cast_decimals_to_double(
        lines.variant_reconciliation(read_table(spark, data_dir, "order_lines"))
    )


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country spellings are unmatched in the tier lookup and how much revenue has no tier."""
    tiers_df = read_table(spark, data_dir, "country_tiers")
    return cast_decimals_to_double(
        lines.tier_coverage(read_table(spark, data_dir, "order_lines"), tiers_df)
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily line count with its recent baseline for that weekday."""
    return lines.volume_anomalies(read_table(spark, data_dir, "order_lines"))


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each day whether order files landed and whether they contained recent sales."""
    return lines.delivery_timeliness(read_table(spark, data_dir, "order_lines"))
