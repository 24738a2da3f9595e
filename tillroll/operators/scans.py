"""Cumulative aggregates (prefix scans) over ordered groups of any size, including the whole table.

A plain window processes each group in a single task. These operators range-partition the rows by sort order
instead, so a large group spans many tasks. Each partition evaluates its own window, and a small summary carries
each group's state across partition boundaries. Only the first and last group of a partition can cross a
boundary, so the summary has at most two rows per partition and is safe to broadcast.

``order_by`` is always ascending with nulls first; negate a numeric column for descending order. Identical rows
cannot be split across partitions, so aggregate them into counts first.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.workspace import materialize

_RANGE_ID_COLUMN = "_range"


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: ColumnOrName,
) -> DataFrame:
    """For each ``name=value``, add the group's inclusive running sum as ``name`` and its total as ``name_total``."""
    partitioned = _partition_by_range(df, keys, order_by)
    summaries = partitioned.groupBy(*keys, _RANGE_ID_COLUMN).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    summary_window = _cross_partition_window(keys)
    local_window = Window.partitionBy(_RANGE_ID_COLUMN, *keys).orderBy(*order_by)
    carryover, results = {}, {}
    for name, value in values.items():
        carryover[f"_before_{name}"] = F.sum(name).over(
            _cumulative_window(summary_window, -1)
        )
        carryover[f"_total_{name}"] = F.sum(name).over(
            _cumulative_window(summary_window, Window.unboundedFollowing)
        )
        local_total = F.sum(value).over(
            _cumulative_window(local_window, Window.unboundedFollowing)
        )
        results[name] = zeroifnull(f"_before_{name}") + zeroifnull(
            F.sum(value).over(_cumulative_window(local_window, 0))
        )
        results[f"{name}_total"] = coalesce(f"_total_{name}", local_total, lit(0))
    return (
        _join_carryover(partitioned, summaries, keys, carryover)
        .withColumns(results)
        .drop(_RANGE_ID_COLUMN, *carryover)
    )


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: ColumnOrName,
) -> DataFrame:
    """For each ``name=value``, add the last non-null value from the group's preceding rows.

    To use this as an as-of join, union both sides and populate the value on only one. Rows with a value must
    be unique in ``order_by``; rows without one may tie.
    """
    partitioned = _partition_by_range(df, keys, order_by)
    latest_values = [
        max_by(value, when(as_column(value).isNotNull(), struct(*order_by))).alias(name)
        for name, value in values.items()
    ]
    summaries = partitioned.groupBy(*keys, _RANGE_ID_COLUMN).agg(*latest_values)
    summary_window = _cross_partition_window(keys)
    local_window = Window.partitionBy(_RANGE_ID_COLUMN, *keys).orderBy(*order_by)
    carryover = {
        f"_before_{name}": last(name, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        )
        for name in values
    }
    results = {
        name: coalesce(
            last(value, ignorenulls=True).over(_cumulative_window(local_window, -1)),
            f"_before_{name}",
        )
        for name, value in values.items()
    }
    return (
        _join_carryover(partitioned, summaries, keys, carryover)
        .withColumns(results)
        .drop(_RANGE_ID_COLUMN, *carryover)
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's values at rank ``ceil(fraction * n)`` in ascending order, one column per fraction.

    ``histogram`` has one row per group and value, with its frequency in ``count_col``. In the result,
    ``count_col`` holds the group's ``n``.
    """
    cumulative = add_running_sums(histogram, keys, [value_col], _place=count_col)
    predicates = {
        name: f"_place * {q.denominator} >= _place_total * {q.numerator}"
        for name, q in fractions.items()
    }
    quantiles = [
        expr(f"min(`{value_col}`) FILTER (WHERE {predicate})").alias(name)
        for name, predicate in predicates.items()
    ]
    return cumulative.groupBy(*keys).agg(*quantiles, F.sum(count_col).alias(count_col))


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # The hash lets a partition boundary fall between tied rows. Materializing fixes the sampled boundaries, so
    # that the summaries and the windows see the same ranges.
    partitioned = df.repartitionByRange(*keys, *order_by, xxhash64(*df.columns))
    return materialize(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id()))


def _cross_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _join_carryover(
    partitioned: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    carryover: Mapping[str, Column],
) -> DataFrame:
    key_aliases = {name: f"_carried_{name}" for name in (*keys, _RANGE_ID_COLUMN)}
    ranges_spanned = count("*").over(
        _cumulative_window(_cross_partition_window(keys), Window.unboundedFollowing)
    )
    carryover_df = (
        summaries.withColumns({**carryover, "_spanned": ranges_spanned})
        .filter("_spanned > 1")
        .select(*key_aliases, *carryover)
        .withColumnsRenamed(key_aliases)
    )
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return partitioned.join(broadcast(carryover_df), join_condition, "left").drop(
        *key_aliases.values()
    )
