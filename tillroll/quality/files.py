"""Input file audits. CSV audits operate on records with the columns ``file_name, record_no, record_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tillroll.filesystem import require_path
from tillroll.functions.csv_fields import parse_field, split_fields
from tillroll.functions.times import parse_timestamp
from tillroll.sources.csv_files import decode_records, is_parquet_input, scan_lines
from tillroll.sources.csv_records import assemble_records
from tillroll.sources.deliveries import (
    list_input_files,
    relative_file_path,
    run_skipping_unreadable_files,
)
from tillroll.sources.order_records import (
    extract_file_headers,
    missing_headers,
    read_records,
)
from tillroll.workspace import materialize

# Headers required to clean a file, in reporting order.
REQUIRED_HEADERS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice")

_VALUE_TYPES = ("null", "integer", "decimal", "timestamp", "text")


def summarize_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the data record count, column count, missing columns and status per CSV file or archive member.

    Every file is reported: zero-byte files as ``empty`` and corrupt files as ``unreadable``.
    """
    if is_parquet_input(spark, source):
        files = extract_file_headers(read_records(spark, source)).withColumn(
            "is_readable", lit(True)
        )
    else:
        scan = scan_lines(spark, source)
        records, unreadable_files = run_skipping_unreadable_files(
            scan, lambda lines: decode_records(assemble_records(lines, source))
        )
        files = (
            list_input_files(scan, source, unreadable_files)
            .join(extract_file_headers(records), "file_name", "left")
            .fillna(0)
        )
    return files.withColumn(
        "missing_columns", missing_headers(REQUIRED_HEADERS, col("names"))
    ).selectExpr(
        "file_name",
        "data_records",
        "coalesce(array_size(names), 0) AS column_count",
        "missing_columns",
        """CASE WHEN NOT is_readable THEN 'unreadable'
                WHEN data_records = 0 THEN 'empty'
                WHEN missing_columns != '' THEN 'missing_columns'
                ELSE 'ok' END AS status""",
    )


def summarize_parquet_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``row_count`` and ``status`` (ok, empty or unreadable) of each Parquet file.

    Works with any schema and reads only the file footers.
    """
    require_path(spark, source)
    scan = spark.read.schema("no_column_is_read int").parquet(
        source, recursiveFileLookup=True
    )
    row_counts, unreadable_files = run_skipping_unreadable_files(
        scan, lambda df: count_rows_per_file(df, source)
    )
    return describe_parquet_files(
        list_input_files(scan, source, unreadable_files), row_counts
    )


def count_rows_per_file(scan: DataFrame, source: str) -> DataFrame:
    """Eagerly count the rows per ``file_name``. Empty files are omitted."""
    row_counts = scan.groupBy("_metadata.file_path").agg(count("*").alias("row_count"))
    file_name = relative_file_path(scan.sparkSession, source, "file_path")
    return materialize(row_counts.select(file_name.alias("file_name"), "row_count"))


def describe_parquet_files(files: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``status`` of every file in ``files``."""
    return files.join(row_counts, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(row_count, 0) AS row_count",
        "CASE WHEN NOT is_readable THEN 'unreadable' WHEN row_count IS NULL THEN 'empty' ELSE 'ok' END AS status",
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Count values by type and infer the narrowest compatible type for each column of each file.

    Records whose field count differs from the header's are ignored. Values are aggregated by field count before
    the join to the headers, so the records themselves are neither joined nor shuffled.
    """
    fields = records.filter("record_no > 0").withColumn(
        "fields", split_fields("record_text")
    )
    values = fields.selectExpr(
        "file_name", "size(fields) AS width", "posexplode_outer(fields) AS (at, field)"
    )
    value_types = values.withColumn("value", parse_field(col("field"))).withColumn(
        "kind", _infer_value_type(col("value"))
    )
    type_counts = value_types.groupBy("file_name", "width", "at").agg(
        *(
            expr(f"count_if(kind = '{value_type}') AS {value_type}_count")
            for value_type in _VALUE_TYPES
        )
    )
    header_columns = _extract_headers(records).selectExpr(
        "file_name", "size(names) AS width", "posexplode(names) AS (at, column_name)"
    )
    column_stats = header_columns.join(
        type_counts, ["file_name", "width", "at"], "left"
    ).selectExpr(
        "file_name",
        "at + 1 AS column_no",
        "column_name",
        *(
            f"coalesce({value_type}_count, 0) AS {value_type}_count"
            for value_type in _VALUE_TYPES
        ),
    )
    return column_stats.selectExpr(
        "*",
        """CASE WHEN text_count > 0 THEN 'string'
                WHEN timestamp_count > 0 THEN IF(integer_count + decimal_count > 0, 'string', 'timestamp')
                WHEN decimal_count > 0 THEN 'decimal'
                WHEN integer_count > 0 THEN 'integer'
                ELSE 'empty' END AS detected_type""",
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    return records.filter("record_no = 0").select(
        "file_name", split_fields("record_text").alias("names")
    )


def _infer_value_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.rlike(r"\A-?\d++\z"), "integer")
        .when(value.rlike(r"\A-?\d++\.\d++\z"), "decimal")
        .when(parse_timestamp(value).isNotNull(), "timestamp")
        .otherwise("text")
    )
