"""Data quality gates that fail a job before it publishes empty or invalid data."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from tillroll.errors import DataQualityError

logger = logging.getLogger(__name__)

# Required columns for cleaned order lines. Their null counts are reported.
QUALITY_GATE_COLUMNS = (
    "customer_id",
    "invoice_date",
    "quantity",
    "unit_price",
    "total_price",
)

# Expected row counts for a normal day. Lower counts log a warning.
EXPECTED_LINES = 100_000
EXPECTED_PRODUCTS = 10
EXPECTED_CUSTOMERS = 100
EXPECTED_LOADED_ROWS = 11


def require_columns(df: DataFrame, columns: Iterable[str], stage: str) -> None:
    """Raise ``DataQualityError`` listing any missing columns. Names are compared case-insensitively."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise DataQualityError(f"{stage}: missing columns {', '.join(missing)}")


def check_row_count(row_count: int, stage: str, min_expected: int = 1) -> None:
    """Raise ``DataQualityError`` if a stage has no rows, and warn if it has fewer than ``min_expected``."""
    if row_count == 0:
        raise DataQualityError(f"{stage}: no rows")
    if row_count < min_expected:
        logger.warning(
            "%s: only %d rows, expected at least %d", stage, row_count, min_expected
        )


def check_references(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    stage: str | Column,
    weight: str | None = None,
) -> None:
    """Check referential integrity, failing on duplicate dimension keys or orphaned facts. Null keys never match.

    Both sides are counted per key instead of joined, so partial aggregation reduces a hot key to one row per task.
    If the facts are pre-aggregated, ``weight`` names the column holding the number of facts each row represents.
    To check several dimensions in one pass, union their keys and pass the column that identifies them as ``stage``.
    """
    stage_col = lit(stage).alias("_stage")
    fact_count = col(weight) if weight else lit(1)
    fact_keys_df = facts.select(
        stage_col, key, fact_count.alias("facts"), lit(0).alias("entries")
    )
    all_keys_df = fact_keys_df.union(dimension.select(stage_col, key, lit(0), lit(1)))
    counts_df = all_keys_df.groupBy("_stage", key).agg(
        F.sum("facts").alias("facts"), F.sum("entries").alias("entries")
    )
    is_orphan = (col("entries") == 0) | isnull(key)
    totals_df = counts_df.groupBy("_stage").agg(
        expr("count_if(entries > 1)"), F.sum(when(is_orphan, col("facts")))
    )
    violations = [
        (
            f"{table}: {n_duplicates} keys are repeated"
            if n_duplicates
            else f"{table}: {n_orphans} facts have no row"
        )
        for table, n_duplicates, n_orphans in totals_df.collect()
        if n_duplicates or n_orphans
    ]
    if violations:
        raise DataQualityError("; ".join(sorted(violations)))


def line_gate_counts(row_filter: Column) -> list[Column]:
    """Build the aggregate expressions for the order line quality gate, over the rows matching ``row_filter``."""
    checks = {f"null_{name}": f"{name} IS NULL" for name in QUALITY_GATE_COLUMNS}
    checks |= {"bad_quantity": "quantity <= 0", "bad_price": "unit_price <= 0"}
    counts = [
        count_if(row_filter & expr(predicate)).alias(name)
        for name, predicate in checks.items()
    ]
    return [count_if(row_filter).alias("row_count"), *counts]


def enforce_line_gate(counts: Mapping[str, int], stage: str) -> None:
    """Validate :func:`line_gate_counts` results: fail on zero rows or non-positive values, and only warn on nulls."""
    check_row_count(counts["row_count"], stage)
    null_counts = {
        name: counts[f"null_{name}"]
        for name in QUALITY_GATE_COLUMNS
        if counts[f"null_{name}"]
    }
    if null_counts:
        logger.warning("%s: null values %s", stage, null_counts)
    for metric, label in (("bad_quantity", "quantities"), ("bad_price", "prices")):
        if counts[metric]:
            raise DataQualityError(
                f"{stage}: {counts[metric]} {label} are not positive"
            )
