"""Parse order file records into typed order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.functions.csv_fields import parse_field, split_fields
from tillroll.functions.text import decode_escapes
from tillroll.functions.times import parse_timestamp
from tillroll.operators.skew import ensure_min_parallelism
from tillroll.sources.csv_files import (
    decode_records,
    is_parquet_input,
    read_csv_records,
)
from tillroll.sources.tables import LINE_HEADER, LINE_TYPES, SCHEMAS

REJECT_COLUMNS = ("file_name", "record_no", "reason", "record_text")

_TEXT_FIELDS = [name for name, dtype in LINE_TYPES.items() if dtype == "string"]


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Read order files as ``file_name, record_no, record_text``; record 0 is a file's header.

    ``source`` contains either the original ISO-8859-1 CSV files with headers, or a Parquet archive of them with
    one row per record. Files are listed eagerly, at call time.
    """
    if not is_parquet_input(spark, source):
        return read_csv_records(spark, source)
    return decode_records(
        ensure_min_parallelism(spark.read.schema(SCHEMAS["order_csv"]).parquet(source))
    )


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's ``data_records`` count and header ``names`` (empty for a missing or malformed header)."""
    record_counts = records.groupBy("file_name").agg(
        expr("count_if(record_no > 0) AS data_records")
    )
    headers = records.filter("record_no = 0").select(
        "file_name", split_fields("record_text").alias("names")
    )
    return record_counts.join(headers, "file_name", "left").withColumn(
        "names", coalesce("names", array())
    )


def missing_headers(required: Sequence[str], header_names: Column) -> Column:
    """Return the required column names missing from a header as a comma-separated string."""
    return array_join(
        array_except(lit(list(required)), coalesce(header_names, array())), ","
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each data record's eight fields into typed columns by position.

    ``reason`` is null for a valid record, ``fields`` for malformed quoting or a wrong field count, and otherwise
    the name of the first field that fails to parse. ``record_text`` is kept only for invalid records.
    """
    return _parse_fields(
        records, [lit(index) for index in range(len(LINE_TYPES))], str(len(LINE_TYPES))
    )


def with_header_layout(headers: DataFrame) -> DataFrame:
    """Replace a header's ``names`` with its field count (``width``) and field positions.

    ``places`` holds the positions of the eight standard fields, and ``other_places`` the names and positions of
    the rest. A duplicate name resolves to its first occurrence, and a missing name has position -1.
    """
    indexed_names = transform(
        "names", lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    layouts = headers.withColumns(
        {
            "width": size("names"),
            "places": array(
                *(
                    (array_position("names", name) - 1).cast("int")
                    for name in LINE_HEADER
                )
            ),
        }
    )
    extra_columns = F.filter(
        indexed_names, lambda column: ~array_contains("places", column["at"])
    )
    return layouts.withColumn("other_places", extra_columns).drop("names")


def parse_records_by_header(records: DataFrame) -> DataFrame:
    """Parse records like :func:`parse_records`, but resolve fields by the ``names`` in each record's header.

    A duplicate name resolves to its first occurrence, and a missing name yields null. Extra fields are kept with
    their names in ``other_columns``. To resolve each header only once, apply :func:`with_header_layout` before
    joining the headers to the records.
    """
    records = records if "places" in records.columns else with_header_layout(records)
    extra_columns_sql = "transform(other_places, other -> named_struct('name', other.name, 'value', get(fields, other.at)))"
    positions = [get("places", index) for index in range(len(LINE_HEADER))]
    return _parse_fields(
        records,
        positions,
        "width",
        f"IF(fields IS NULL, NULL, {extra_columns_sql}) AS other_columns",
    )


def _parse_fields(
    records: DataFrame,
    positions: Sequence[Column],
    field_count_sql: str,
    *extra_exprs: str,
) -> DataFrame:
    tokenized = records.filter("record_no > 0").withColumn(
        "fields", split_fields("record_text")
    )
    untyped = tokenized.withColumns(
        {
            name: parse_field(get("fields", index))
            for index, name in zip(positions, LINE_TYPES)
        }
    )
    parsers = {
        "quantity": _parse_integer,
        "invoice_date": parse_timestamp,
        "unit_price": _parse_price,
        "customer_id": _parse_integer,
    }
    typed = untyped.withColumns(
        {f"typed_{name}": parse(col(name)) for name, parse in parsers.items()}
    )
    parse_error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND typed_{name} IS NULL THEN '{name}'"
        for name in parsers
    )
    reason_sql = f"CASE WHEN NOT array_size(fields) <=> {field_count_sql} THEN 'fields' {parse_error_cases} END"
    parsed = typed.withColumn("reason", expr(reason_sql)).selectExpr(
        *(
            f"typed_{name} AS {name}" if name in parsers else name
            for name in LINE_TYPES
        ),
        *extra_exprs,
        "file_name",
        "record_no",
        "reason",
        "IF(reason IS NULL, NULL, record_text) AS record_text",
    )
    # Block predicate pushdown: a pushed-down filter would re-parse the record for every column it references.
    return parsed.select(inline(array(struct("*"))))


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid order lines from the output of :func:`parse_records`."""
    return parsed.filter("reason IS NULL").select(*LINE_TYPES)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that :func:`parse_records` could not parse, with their location and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def with_decoded_escapes(lines: DataFrame) -> DataFrame:
    """Decode the backslash escapes in the four text fields."""
    return lines.withColumns({name: decode_escapes(name) for name in _TEXT_FIELDS})


def _parse_integer(text: Column) -> Column:
    return when(
        text.rlike(r"\A-?\d{1,18}(\.0)?\z"), substring_index(text, ".", 1)
    ).try_cast("bigint")


def _parse_price(text: Column) -> Column:
    return when(text.rlike(r"\A-?\d{1,14}(\.\d{1,4})?\z"), text).try_cast(
        LINE_TYPES["unit_price"]
    )
