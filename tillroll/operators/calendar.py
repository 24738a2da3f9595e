"""Date utilities for calendar time series and load dates.

A group with at most one row per calendar day stays small regardless of the underlying data volume, so it is
safe to use plain window functions over such groups and to collect the dates to the driver.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
)

from tillroll.errors import DataQualityError


def collect_load_dates(*dfs: DataFrame) -> list[date]:
    """Collect the distinct ``load_date`` values of one or more DataFrames, in ascending order."""
    dates_df = reduce(
        DataFrame.union, (df.select("load_date") for df in dfs)
    ).distinct()
    load_dates = [row.load_date for row in dates_df.collect()]
    if None in load_dates:
        raise DataQualityError("Some rows have no load_date")
    return sorted(load_dates)


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from a list of dates."""
    return expr("array({})".format(", ".join(f"DATE'{day}'" for day in dates))).cast(
        "array<date>"
    )


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end_date: Column | None = None,
) -> DataFrame:
    """Add a row for each missing day after a group's first date, with 0 in all value columns.

    The series ends on ``end_date`` if given, or otherwise on the group's last date.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = coalesce(
        date_sub(next_date, 1), col(date_col) if end_date is None else end_date
    )
    exploded_df = daily_df.withColumn("_gap", datediff(gap_end, date_col)).withColumn(
        "_offset", expr("explode(sequence(0, _gap))")
    )
    return exploded_df.select(
        *keys,
        date_add(date_col, "_offset").alias(date_col),
        *(
            expr(f"IF(_offset = 0, `{name}`, 0)").alias(name)
            for name in daily_df.drop(*keys, date_col).columns
        ),
    )


def collect_distinct_dates(df: DataFrame, *date_exprs: Column) -> list[date | None]:
    """Collect the distinct values of the given date expressions, for use with :func:`date_partition_filter`."""
    return [
        row[0] for row in df.select(explode(array(*date_exprs))).distinct().collect()
    ]


def date_partition_filter(column: str, dates: Iterable[date | None]) -> Column:
    """Build a filter on a date column from literals, so that Spark can prune the partitions of all other dates."""
    dates = set(dates)
    literals = ", ".join(f"DATE'{day}'" for day in sorted(dates - {None}))
    predicates = [f"`{column}` IN ({literals})"] * bool(literals) + [
        f"`{column}` IS NULL"
    ] * (None in dates)
    return expr(" OR ".join(predicates) or "false")
