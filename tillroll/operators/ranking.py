"""Top-N selection over a whole table or per group.

Spark limits every input partition to each group's first ``n`` rows before it shuffles (for ``n`` up to
``spark.sql.optimizer.windowGroupLimitThreshold``), so a very large group is never sent to one task in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


def nulls_last_order(*sort_keys: str) -> list[Column]:
    """Build a sort order with nulls last. Prefix a column name with ``-`` to sort it descending."""
    return [
        desc_nulls_last(name[1:]) if name[0] == "-" else asc_nulls_last(name)
        for name in sort_keys
    ]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1 in ``rank_col``. Null is treated as a regular key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_best_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the table's first ``n`` rows, numbered from 1 in ``rank_col``, without a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )
