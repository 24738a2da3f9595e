"""Ingest raw order files into cleaned Parquet."""

import logging
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    left,
    lit,
    when,
)

from tillroll.errors import DataQualityError
from tillroll.filesystem import require_disjoint_paths
from tillroll.functions.csv_fields import split_fields
from tillroll.functions.money import line_total
from tillroll.operators.cleaning import (
    clean_basic,
    clean_strict,
    is_basic_line,
    is_sale,
)
from tillroll.operators.gates import enforce_line_gate, line_gate_counts
from tillroll.operators.joins import Lookup
from tillroll.session import session_settings
from tillroll.sinks.parquet import replace_parquet
from tillroll.sources.nanoseconds import (
    NANOSECONDS_AS_INTEGERS,
    read_with_microsecond_timestamps,
)
from tillroll.sources.order_records import (
    extract_file_headers,
    missing_headers,
    parse_records,
    parse_records_by_header,
    read_records,
    get_rejected_records,
    get_valid_lines,
    with_decoded_escapes,
    with_header_layout,
)
from tillroll.sources.tables import LINE_HEADER, LINE_TYPES
from tillroll.workspace import materialize, observe_metrics, scratch

logger = logging.getLogger(__name__)

# How a job handles files with an invalid header.
BadHeaderPolicy = Literal["warn", "fail"]

# Required columns when mapping fields by name. A file missing any of them is rejected.
ESSENTIAL_HEADERS = ("CustomerID", "Quantity", "InvoiceDate")


@dataclass(frozen=True)
class IngestResult:
    """The written order lines and the counts of data records read, quarantined and kept."""

    lines: DataFrame
    records: int
    rejected: int
    kept: int


@scratch()
def ingest_basic(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    bad_headers: BadHeaderPolicy = "warn",
) -> IngestResult:
    """Read order CSV files, drop guest orders and returns, and overwrite ``output`` with the cleaned lines.

    ``quarantine`` is overwritten with the records that fail parsing. Fields are mapped by position, so an
    unexpected header logs a warning or, if ``bad_headers`` is "fail", fails the job before ``output`` is modified.
    """
    require_disjoint_paths(spark, source, output, quarantine)
    records = read_records(spark, source)
    metrics = _quarantine_and_check_headers(
        records, quarantine, is_basic_line(), bad_headers
    )
    return _write_lines(
        clean_basic(get_valid_lines(parse_records(records))), output, metrics
    )


@scratch()
def ingest_strict(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    bad_headers: BadHeaderPolicy = "warn",
) -> IngestResult:
    """Read order CSV files with backslash escapes and overwrite ``output`` with the validated sales.

    If the quality gate fails, or no header has all of the customer, date, quantity and price columns, ``output``
    is left unchanged. The quarantine is written either way, since it usually explains the failure. Individual
    unexpected headers are handled as in :func:`ingest_basic`.
    """
    require_disjoint_paths(spark, source, output, quarantine)
    records = read_records(spark, source)
    metrics = _quarantine_and_check_headers(records, quarantine, is_sale(), bad_headers)
    enforce_line_gate(metrics, "cleaned lines")
    if metrics["least_lacking"]:
        raise DataQualityError(
            f"order files: missing columns {metrics['least_lacking']}"
        )
    return _write_lines(
        with_decoded_escapes(clean_strict(get_valid_lines(parse_records(records)))),
        output,
        metrics,
    )


@scratch()
def ingest_by_header(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    bad_headers: BadHeaderPolicy = "warn",
) -> IngestResult:
    """Ingest like :func:`ingest_basic`, but map each file's columns by header name, in any order.

    Lines retain their file name, record number and unknown columns. Malformed records go to ``<quarantine>/records``.
    A file missing a required column is rejected entirely and listed in ``<quarantine>/files`` with a warning.
    If ``bad_headers`` is "fail", the job instead fails before anything is overwritten.
    """
    require_disjoint_paths(spark, source, output, quarantine)
    records = read_records(spark, source)
    has_missing_columns = col("missing_columns") != ""
    header_lookup = Lookup(
        with_header_layout(
            extract_file_headers(records).withColumn(
                "missing_columns", missing_headers(ESSENTIAL_HEADERS, col("names"))
            )
        ),
        **_header_error_metrics(
            has_missing_columns, concat(lit("lacks "), "missing_columns")
        ),
    )
    _report_header_errors(header_lookup.measured, bad_headers)
    rejected_files = header_lookup.frame.filter(has_missing_columns).select(
        "file_name", "data_records", "missing_columns"
    )
    replace_parquet(rejected_files, f"{quarantine}/files")
    parsed = materialize(
        parse_records_by_header(
            header_lookup.attach(records, ["file_name"], "inner").filter(
                ~has_missing_columns
            )
        )
    )
    metrics = _quarantine_and_count(parsed, f"{quarantine}/records", is_basic_line())
    lines = parsed.filter("reason IS NULL").select(
        "file_name", "record_no", *LINE_TYPES, "other_columns"
    )
    return _write_lines(clean_basic(lines), output, metrics)


@scratch()
def quarantine_rejects(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Overwrite ``quarantine`` with the records that fail parsing, and return them."""
    require_disjoint_paths(spark, source, quarantine)
    parsed, observation = observe_metrics(
        parse_records(read_records(spark, source)),
        records=count("*"),
        rejected=count("reason"),
    )
    quarantined = replace_parquet(get_rejected_records(parsed), quarantine)
    logger.info(
        "Read %(records)d records and quarantined %(rejected)d", observation.get
    )
    return quarantined


def repair_timestamps(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Copy an archive to ``output``, rounding nanosecond timestamps down to microseconds."""
    require_disjoint_paths(spark, source, output)
    with session_settings(spark, NANOSECONDS_AS_INTEGERS):
        return replace_parquet(read_with_microsecond_timestamps(spark, source), output)


def _quarantine_and_check_headers(
    records: DataFrame, quarantine: str, keep: Column, bad_headers: BadHeaderPolicy
) -> dict[str, Any]:
    """Run :func:`_quarantine_and_count` and validate header names and order in the same pass."""
    is_header = col("record_no") == 0
    column_names = split_fields("record_text")
    is_bad_header = is_header & ~column_names.eqNullSafe(lit(list(LINE_HEADER)))
    records, header_observation = observe_metrics(
        records,
        least_lacking=F.min(
            when(
                is_header,
                missing_headers([*ESSENTIAL_HEADERS, "UnitPrice"], column_names),
            )
        ),
        **_header_error_metrics(
            is_bad_header, concat(lit("starts with "), left("record_text", lit(200)))
        ),
    )
    metrics = _quarantine_and_count(parse_records(records), quarantine, keep)
    _report_header_errors(header_observation.get, bad_headers)
    return metrics | header_observation.get


def _header_error_metrics(
    is_bad_header: Column, error_message: Column
) -> dict[str, Column]:
    return {
        "bad_files": count_if(is_bad_header),
        "example": F.min(
            when(is_bad_header, concat_ws(" ", "file_name", error_message))
        ),
    }


def _report_header_errors(
    metrics: dict[str, Any], bad_headers: BadHeaderPolicy
) -> None:
    if metrics["bad_files"]:
        message = "Files with a bad header: {bad_files}. For example, {example}".format(
            **metrics
        )
        if bad_headers != "warn":
            raise DataQualityError(message)
        logger.warning("%s", message)


def _quarantine_and_count(
    parsed: DataFrame, quarantine: str, keep: Column
) -> dict[str, int]:
    """Quarantine rejected records and collect the quality gate and reporting counts in the same pass."""
    observation = Observation()
    observed = parsed.withColumn("total_price", line_total()).observe(
        observation,
        count("*").alias("records"),
        count("reason").alias("rejected"),
        *line_gate_counts(isnull("reason") & keep),
    )
    replace_parquet(get_rejected_records(observed), quarantine)
    logger.info(
        "Read %(records)d records, quarantined %(rejected)d and kept %(row_count)d",
        observation.get,
    )
    return observation.get


def _write_lines(
    lines: DataFrame, output: str, metrics: dict[str, Any]
) -> IngestResult:
    return IngestResult(
        replace_parquet(lines, output),
        metrics["records"],
        metrics["rejected"],
        metrics["row_count"],
    )
