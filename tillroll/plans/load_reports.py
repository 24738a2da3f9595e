"""Per-load summaries for collections and tables. The unpartitioned window covers only one row per load."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillroll.functions.money import sum_or_zero
from tillroll.operators.gates import EXPECTED_LOADED_ROWS


def summarize_appends(
    documents: DataFrame, collection: str, amount_col: str
) -> DataFrame:
    """Return each load's insert count, null count, sum of ``amount_col`` and cumulative document count."""
    null_count_expr = " + ".join(
        f"int(`{column}` IS NULL)" for column in documents.columns
    )
    load_stats = documents.groupBy("load_date").agg(
        count("*").alias("inserted"),
        F.sum(expr(null_count_expr)).alias("null_values"),
        sum_or_zero(amount_col).alias("total_amount"),
    )
    return load_stats.select(
        lit(collection).alias("collection"),
        "load_date",
        "inserted",
        F.sum("inserted").over(Window.orderBy("load_date")).alias("total_documents"),
        "null_values",
        "total_amount",
    )


def summarize_overwrites(
    loaded: DataFrame,
    replaced_counts: Mapping[date, int],
    table_name: str,
    amount_col: str,
) -> DataFrame:
    """Return each load's loaded and replaced row counts, sum of ``amount_col`` and row count status."""
    load_stats = loaded.groupBy("load_date").agg(
        count("*").alias("loaded_rows"), sum_or_zero(amount_col).alias("total_amount")
    )
    map_entries = ", ".join(
        f"DATE'{load_date}', {row_count}L"
        for load_date, row_count in replaced_counts.items()
    )
    return load_stats.select(
        lit(table_name).alias("table_name"),
        "load_date",
        "loaded_rows",
        expr(f"map({map_entries})[load_date]").alias("replaced_rows"),
        "total_amount",
        expr(f"IF(loaded_rows < {EXPECTED_LOADED_ROWS}, 'low', 'ok') AS status"),
    )
