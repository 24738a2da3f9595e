"""Schemas and Parquet readers for the retailer's raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when

from tillroll.filesystem import require_path
from tillroll.functions.times import parse_timestamp
from tillroll.operators.gates import require_columns

# The fields of an order line in file order, with their types.
LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}

# The corresponding column names in an order file's header.
LINE_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINE_TYPES.items())

SCHEMAS = {
    "order_lines": f"{LINE_SCHEMA}, source_file string, landed_at timestamp_ntz",
    "order_csv": "file_name string, record_no bigint, raw_record binary",
    "legacy_lines": (
        "invoice_no string, stock_code string, description string, quantity bigint, invoice_date_ns bigint,"
        " unit_price decimal(18,4), customer_id bigint, country string, exported_at_ns bigint"
    ),
    "customer_loads": (
        "load_date date, customer_id bigint, country string, monetary decimal(18,4), frequency bigint,"
        " last_purchase timestamp_ntz"
    ),
    "product_loads": (
        "load_date date, country string, stock_code string, description string, customer_tier string,"
        " total_revenue decimal(18,4), order_count bigint, revenue_rank int"
    ),
    "country_tiers": "country string, tier string, world_region string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, wait_seconds: float = 0) -> DataFrame:
    """Read a file, directory or glob with its stored schema. Fail if it is still missing after ``wait_seconds``."""
    require_path(spark, path, wait_seconds)
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str, wait_seconds: float = 0) -> DataFrame:
    """Read order lines from Parquet files written by this library or another tool."""
    return conform_lines(read_parquet(spark, path, wait_seconds))


def conform_lines(lines: DataFrame) -> DataFrame:
    """Rename and cast order line columns to the library's schema; extra columns pass through.

    Tools built on pandas keep the CSV header names, write prices and IDs as doubles with NaN for null, and
    may leave timestamps as strings. A value that cannot be cast fails the job rather than becoming null.
    """
    lines = lines.withColumnsRenamed(dict(zip(LINE_HEADER, LINE_TYPES)))
    require_columns(lines, list(LINE_TYPES)[1:], "order lines")
    conversions = {}
    for name, dtype in lines.dtypes:
        if LINE_TYPES.get(name, dtype) == dtype:
            continue
        value = (
            when(~isnan(name), col(name)) if dtype in ("float", "double") else col(name)
        )
        converted = value.try_cast(LINE_TYPES[name])
        if (name, dtype) == ("invoice_date", "string"):
            converted = coalesce(parse_timestamp(value), converted)
        error_message = concat(
            lit(f"{name} is not a {LINE_TYPES[name]}: "), value.cast("string")
        )
        conversions[name] = when(
            value.isNotNull(), coalesce(converted, raise_error(error_message))
        )
    return lines.withColumns(conversions)
