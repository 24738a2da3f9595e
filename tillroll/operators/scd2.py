"""Type 2 slowly changing dimensions: history tables that keep every version of a row.

Both merges accept multiple loads at once and produce the same history as merging them sequentially, so a
backfill costs one shuffle. Closed versions pass through unchanged. A key has at most one row per load,
which keeps every window small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    datediff,
    get,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from tillroll.functions.keys import version_id
from tillroll.operators.calendar import date_array

# A row's position in the merge order: 0 for an existing open version, 1 and up for the loads.
_MERGE_ORDER_COLUMN = "_turn"


def merge_by_timestamp(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at_col: str,
    load_col: str | None = None,
) -> DataFrame:
    """Open a new version when a key is new or its ``updated_at_col`` has increased.

    Other changes are ignored, as are rows with a null key or timestamp, and absent keys stay open. ``load_col``
    is the date column that orders multiple loads; omit it for a single load. ``history`` is None on the
    first run. The result has the source's columns and ``scd_id, updated_at, valid_from, valid_to``.
    Evaluating it fails if a load contains duplicate keys.
    """
    value_cols = [name for name in source.columns if name != load_col]
    merge_order = (
        datediff(load_col, lit(date.min.isoformat())) + 1 if load_col else lit(1)
    )
    incoming = source.dropna(subset=[key, updated_at_col]).select(
        *value_cols, merge_order.alias(_MERGE_ORDER_COLUMN)
    )
    key_window = Window.partitionBy(key).orderBy(_MERGE_ORDER_COLUMN)
    previous_max = F.max(updated_at_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = coalesce(col(updated_at_col) > previous_max, lit(True))
    versions = (
        _union_open_versions(history, incoming)
        .withColumn("_opens", _raise_on_duplicate_key(key, is_newer))
        .filter("_opens")
        .withColumns(
            {
                "scd_id": version_id(key, updated_at_col),
                "updated_at": col(updated_at_col),
                "valid_from": col(updated_at_col),
                "valid_to": lead(updated_at_col).over(key_window),
            }
        )
    )
    return _union_closed_versions(history, versions.drop(_MERGE_ORDER_COLUMN, "_opens"))


def merge_by_values(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    load_col: str,
    load_dates: Sequence[date],
) -> DataFrame:
    """Open a new version when any value changes, and close the versions of keys missing from a load.

    ``load_dates`` lists the dates in the source's ``load_col`` in order; all must be later than the history. The
    result has the source's other columns and ``valid_from, valid_to, closed_by``. Evaluating it fails if a
    load contains duplicate keys.
    """
    value_cols = [name for name in source.columns if name != load_col]
    load_date_array = date_array(load_dates)
    incoming = source.dropna(subset=key).select(
        *value_cols,
        col(load_col).alias("valid_from"),
        array_position(load_date_array, col(load_col))
        .cast("int")
        .alias(_MERGE_ORDER_COLUMN),
    )
    key_window = Window.partitionBy(key).orderBy(_MERGE_ORDER_COLUMN)
    merge_order = col(_MERGE_ORDER_COLUMN)
    row_values = struct(*value_cols)

    def is_present_at(offset: int) -> Column:
        return (
            lead(merge_order, offset).over(key_window).eqNullSafe(merge_order + offset)
        )

    def is_unchanged_at(offset: int) -> Column:
        return is_present_at(offset) & lead(row_values, offset).over(
            key_window
        ).eqNullSafe(row_values)

    next_load_date = get(load_date_array, merge_order)
    flagged = _union_open_versions(history, incoming).withColumns(
        {
            "_opened": when(~is_unchanged_at(-1), col("valid_from")),
            "_ends": _raise_on_duplicate_key(key, ~is_unchanged_at(1)),
            "valid_to": next_load_date,
            "closed_by": when(
                next_load_date.isNotNull(),
                when(is_present_at(1), "changed").otherwise("deleted"),
            ),
        }
    )
    versions = flagged.withColumn(
        "valid_from", F.max("_opened").over(key_window)
    ).filter("_ends")
    return _union_closed_versions(
        history, versions.drop(_MERGE_ORDER_COLUMN, "_opened", "_ends")
    )


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter("valid_to IS NULL")


def is_valid_at(as_of: Column) -> Column:
    """Check whether a version is valid at ``as_of``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    return (col("valid_from") <= as_of) & coalesce(col("valid_to") > as_of, lit(True))


def get_versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot of the table."""
    return history.filter(is_valid_at(as_of))


def _union_open_versions(history: DataFrame | None, incoming: DataFrame) -> DataFrame:
    if history is None:
        return incoming
    return (
        get_open_versions(history)
        .withColumn(_MERGE_ORDER_COLUMN, lit(0))
        .select(*incoming.columns)
        .union(incoming)
    )


def _union_closed_versions(history: DataFrame | None, versions: DataFrame) -> DataFrame:
    return (
        versions
        if history is None
        else versions.unionByName(history.filter("valid_to IS NOT NULL"))
    )


def _raise_on_duplicate_key(key: str, result: Column) -> Column:
    # The check reuses the merge's window, so validating the source needs no extra pass.
    is_duplicate = lag(_MERGE_ORDER_COLUMN).over(
        Window.partitionBy(key).orderBy(_MERGE_ORDER_COLUMN)
    ) == col(_MERGE_ORDER_COLUMN)
    message = concat(
        lit(f"A load must hold each {key} once, but repeats "), col(key).cast("string")
    )
    return when(is_duplicate, raise_error(message)).otherwise(result)
