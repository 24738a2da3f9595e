"""Maintain and query SCD Type 2 customer history tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    max_by,
    struct,
)

from tillroll.errors import DataQualityError
from tillroll.functions.times import timestamp_ntz_literal
from tillroll.operators.calendar import (
    date_array,
    collect_load_dates,
    date_partition_filter,
)
from tillroll.operators.cleaning import clean_strict, all_not_null
from tillroll.operators.joins import Lookup
from tillroll.operators.metrics import ACCOUNT_KEY
from tillroll.operators.scd2 import (
    merge_by_timestamp,
    merge_by_values,
    get_open_versions,
    is_valid_at,
    get_versions_as_of,
)
from tillroll.plans.progress import (
    compute_load_digests,
    filter_loads_by_date,
    find_pending_loads,
    find_new_digests,
)
from tillroll.plans.staging import (
    deduplicate_accounts,
    deduplicate_customers,
    get_load_key_columns,
)
from tillroll.sinks.histories import read_open_versions, write_versions
from tillroll.sinks.parquet import replace_parquet
from tillroll.sinks.versioned import VersionedTable
from tillroll.workspace import materialize, scratch

CUSTOMER_SNAPSHOT = "customer_rfm_snapshot"


def prepare_snapshot_source(customers: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id`` or ``last_purchase``, then deduplicate customers within each load."""
    return deduplicate_customers(
        customers.filter(all_not_null("customer_id", "last_purchase"))
    )


def build_snapshot_versions(
    customers: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Merge loads into the history, opening a new version whenever a customer's ``last_purchase`` advances."""
    source = prepare_snapshot_source(customers)
    return merge_by_timestamp(
        history,
        source,
        "customer_id",
        "last_purchase",
        *get_load_key_columns(customers),
    )


def update_snapshot(table: VersionedTable, customers: DataFrame) -> DataFrame:
    """Merge one undated load, or all pending dated loads, into the snapshot table and return it.

    A new load older than an applied load is rejected; use :func:`repair_snapshot` to apply it.
    """
    metadata = dict(table.notes)
    if get_load_key_columns(customers):
        is_withdrawn = date_partition_filter(
            "load_date", map(date.fromisoformat, metadata.get("withdrawn", []))
        )
        pending = find_pending_loads(
            customers.filter(~is_withdrawn.eqNullSafe(True)), metadata.get("loads", {})
        )
        if table.version.number and not pending.dates:
            return table.read()
        customers, metadata["loads"] = pending.rows, pending.applied
    return write_versions(
        table, build_snapshot_versions(customers, read_open_versions(table)), **metadata
    )


@scratch()
def repair_snapshot(
    table: VersionedTable,
    loads: DataFrame,
    add: Sequence[date] = (),
    withdraw: Sequence[date] = (),
) -> DataFrame:
    """Apply late-arriving loads to the snapshot, withdraw bad loads, and return a per-version audit log.

    A row superseded by a withdrawn load may now open a version, so the history is replayed: ``loads`` must contain
    the late loads and all applied loads, unmodified. The audit log is written under ``<table>/repairs``.
    Rerunning the latest repair is a no-op that returns its audit log.
    """
    applied = table.notes.get("loads", {})
    withdrawn = set(table.notes.get("withdrawn", []))
    add, withdraw = ({day.isoformat() for day in days} for days in (add, withdraw))
    incoming = compute_load_digests(
        filter_loads_by_date(loads, add | applied.keys()), col("load_date"), "load_date"
    )
    if missing := sorted((add | applied.keys()) - incoming.keys()):
        raise DataQualityError(f"The repair needs the loads of {', '.join(missing)}")
    target_digests = {
        day: digest
        for day, digest in (applied | find_new_digests(incoming, applied)).items()
        if day not in withdraw
    }
    metadata = {
        "loads": target_digests,
        "withdrawn": sorted(withdrawn - add | withdraw),
    }
    if "repair" in table.notes and all(
        table.notes[key] == value for key, value in metadata.items()
    ):
        return table.spark.read.parquet(f"{table.path}/repairs/{table.notes['repair']}")
    if table.version.number and "loads" not in table.notes:
        raise DataQualityError("A snapshot of undated loads cannot be replayed")
    with_lineage = loads.withColumn("opened_by", col("load_date"))
    original, repaired = (
        build_snapshot_versions(filter_loads_by_date(with_lineage, days))
        for days in (applied, target_digests)
    )
    repaired = materialize(repaired)
    next_version = table.version.number + 1
    audit_log = replace_parquet(
        _diff_versions(original, repaired), f"{table.path}/repairs/{next_version}"
    )
    write_versions(
        table,
        repaired.drop("opened_by"),
        keep_closed=False,
        repair=next_version,
        **metadata,
    )
    return audit_log


def _diff_versions(original: DataFrame, repaired: DataFrame) -> DataFrame:
    join_keys = ["customer_id", "valid_from"]
    state_expr = (
        "struct(valid_to, opened_by AS load_date, country, monetary, frequency)"
    )
    joined = original.selectExpr(*join_keys, f"{state_expr} AS old").join(
        repaired.selectExpr(*join_keys, f"{state_expr} AS new"), join_keys, "full"
    )
    return joined.withColumn("state", coalesce("new", "old")).selectExpr(
        *join_keys,
        "state.*",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old <=> new THEN 'kept'
                ELSE 'changed' END AS change_kind""",
    )


def update_change_history(table: VersionedTable, loads: DataFrame) -> DataFrame:
    """Merge pending loads into the history table that tracks every change and deletion, and return it.

    A new load older than an applied load is rejected; including it requires a full rebuild.
    """
    pending = find_pending_loads(loads, table.notes.get("loads", {}))
    if table.version.number and not pending.dates:
        return table.read()
    source = deduplicate_customers(pending.rows)
    merged = merge_by_values(
        read_open_versions(table), source, "customer_id", "load_date", pending.dates
    )
    return write_versions(table, merged, loads=pending.applied)


def get_current_customers(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each customer's open version and version count.

    ``stale`` flags customers whose open version differs from their latest load: the snapshot misses corrections
    that do not advance ``last_purchase``.
    """
    attributes = struct("country", "monetary", "frequency")
    latest = (
        prepare_snapshot_source(loads)
        .groupBy("customer_id")
        .agg(max_by(attributes, "load_date").alias("latest"))
    )
    with_version_count = history.withColumn(
        "version_count", count("*").over(Window.partitionBy("customer_id"))
    )
    return (
        get_open_versions(with_version_count)
        .join(latest, "customer_id")
        .withColumn("stale", ~attributes.eqNullSafe(col("latest")))
        .select(
            "customer_id",
            "country",
            "monetary",
            "frequency",
            "valid_from",
            "version_count",
            "stale",
        )
    )


def get_customers_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's version valid at ``as_of``, with the change in spend since then."""
    current_spend = max_by("monetary", "valid_from").over(
        Window.partitionBy("customer_id")
    )
    with_spend_delta = history.withColumn(
        "monetary_since", current_spend - col("monetary")
    )
    return get_versions_as_of(with_spend_delta, timestamp_ntz_literal(as_of)).select(
        "customer_id",
        "country",
        "monetary",
        "frequency",
        "valid_from",
        "valid_to",
        "monetary_since",
    )


def join_sales_to_customer_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time join each sale to the customer version valid at ``invoice_date``, with nulls if unmatched."""
    sales = clean_strict(lines).selectExpr(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "total_price AS amount",
    )
    versions = history.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "country AS store_country",
        "monetary AS store_monetary",
    )
    is_valid_at_sale = is_valid_at(col("invoice_date"))
    return (
        Lookup(versions)
        .attach(sales, ["customer_id"], condition=is_valid_at_sale)
        .drop("valid_to")
    )


def diff_consecutive_loads(loads: DataFrame) -> DataFrame:
    """Return account changes between consecutive loads, classified as added, removed, purchased or restated.

    Each row is emitted twice, as the new state for its own load and the old state for the next, so a single
    aggregation pairs them.
    """
    load_dates = date_array(collect_load_dates(loads))
    account_states = deduplicate_accounts(loads).select(
        *ACCOUNT_KEY,
        (array_position(load_dates, col("load_date")) - 1).cast("int").alias("turn"),
        struct("monetary", "frequency", "last_purchase").alias("state"),
    )
    stacked = account_states.selectExpr(
        *ACCOUNT_KEY,
        "stack(2, turn, NULL, state, turn + 1, state, NULL) AS (turn, old, new)",
    ).withColumn("load_date", get(load_dates, "turn"))
    state_pairs = (
        stacked.filter("turn > 0 AND load_date IS NOT NULL")
        .groupBy("load_date", *ACCOUNT_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    return state_pairs.filter("NOT old <=> new").selectExpr(
        "load_date",
        *ACCOUNT_KEY,
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN new.last_purchase > old.last_purchase THEN 'purchased'
                ELSE 'restated' END AS change_kind""",
        "old.monetary AS old_monetary",
        "new.monetary AS new_monetary",
        "old.frequency AS old_frequency",
        "new.frequency AS new_frequency",
    )
