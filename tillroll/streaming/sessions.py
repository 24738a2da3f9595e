"""Sessionize each customer's sales, allowing a gap of at most 30 minutes between consecutive sales.

Time is bucketed into slots as long as the session gap. A customer's sales in one slot always share a session, and
a session covers a contiguous range of slots. Sessions can therefore be computed from one row per customer and slot,
regardless of line count, and matched back to their sales with an equi-join. Spark's ``session_window`` would need a
watermark, which drops late lines, and would hold a session's invoice numbers in a single state row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    to_date,
    when,
)

from tillroll.functions.times import time_bucket_start, time_bucket
from tillroll.operators.calendar import collect_distinct_dates, date_partition_filter
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.sinks.keyed import MergeOnReadTable
from tillroll.sinks.versioned import VersionedTable
from tillroll.streaming.landing import Landing, has_batch

GAP_SECONDS = 30 * 60

_SLOT_KEY = ["customer_id", "slot"]

# Sessions are partitioned by date range, so finding those that overlap a date can prune the other partitions.
_DATE_RANGE_COLUMNS = ["first_day", "last_day"]


def keep_customer_sessions(landing: Landing, output: str) -> DataFrame:
    """Incrementally maintain each customer's sessions and their totals, and return them.

    Each batch reads only the date partitions it can affect, and writes only the sessions it creates, extends or
    merges.
    """
    spark = landing.spark
    sessions_table = MergeOnReadTable(
        spark,
        output,
        ["customer_id", "session_start", *_DATE_RANGE_COLUMNS],
        _DATE_RANGE_COLUMNS,
    )
    activity_table = VersionedTable(spark, f"{output}/activity")

    def upsert_sessions(sales: DataFrame, batch_id: int) -> None:
        if not has_batch(activity_table, batch_id):
            activity_table.append(
                _aggregate_activity(sales), ["sale_date"], batch=batch_id
            )
        new_activity = activity_table.read_last_append()
        existing_sessions = sessions_table.read_if_present()
        if existing_sessions is None:
            sessions_table.upsert(
                _aggregate_sessions(
                    new_activity, _find_affected_session_slots(new_activity, None)
                ),
                batch_id,
            )
            return
        nearby_dates = collect_distinct_dates(
            new_activity, _slot_date(col("slot") - 1), _slot_date(col("slot") + 1)
        )
        overlap_filter = " OR ".join(
            f"(first_day <= DATE'{day}' AND last_day >= DATE'{day}')"
            for day in nearby_dates
        )
        candidate_sessions = existing_sessions.filter(overlap_filter or "false")
        affected_slots = _find_affected_session_slots(new_activity, candidate_sessions)
        candidate_starts = affected_slots.narrow(
            candidate_sessions.withColumn("slot", _session_slot("session_start")),
            _SLOT_KEY,
        )
        same_day_activity = activity_table.read().filter(
            date_partition_filter(
                "sale_date",
                collect_distinct_dates(affected_slots.frame, _slot_date(col("slot"))),
            )
        )
        updated_sessions = _aggregate_sessions(
            affected_slots.narrow(same_day_activity, _SLOT_KEY), affected_slots
        )
        sessions_table.upsert(
            updated_sessions,
            batch_id,
            removed=affected_slots.attach(candidate_starts, _SLOT_KEY, "semi"),
        )

    landing.feed(
        clean_strict(landing.lines(), "invoice_date"), sessions_table, upsert_sessions
    )
    return sessions_table.read().drop(*_DATE_RANGE_COLUMNS)


def _session_slot(timestamp_column: str) -> Column:
    return time_bucket(timestamp_column, GAP_SECONDS)


def _slot_date(slot: Column) -> Column:
    return to_date(time_bucket_start(slot, GAP_SECONDS))


def _aggregate_activity(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer, slot and invoice, which is all the history that sessionization needs."""
    bucketed_sales = sales.withColumns(
        {"slot": _session_slot("invoice_date"), "sale_date": to_date("invoice_date")}
    )
    return bucketed_sales.groupBy(*_SLOT_KEY, "invoice_no", "sale_date").agg(
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        count("*").alias("line_count"),
        F.sum("total_price").alias("revenue"),
    )


def _find_affected_session_slots(
    new_activity: DataFrame, existing_sessions: DataFrame | None
) -> Lookup:
    """Return every slot of the sessions that contain new activity, along with its session's start time."""
    intervals = new_activity.groupBy(*_SLOT_KEY).agg(
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")
    )
    intervals = intervals.selectExpr(
        "customer_id", "first_sale", "last_sale", "true AS is_fresh"
    )
    if existing_sessions is not None:
        customer_sessions = existing_sessions.join(
            new_activity.select("customer_id").distinct(), "customer_id", "semi"
        )
        intervals = intervals.union(
            customer_sessions.selectExpr(
                "customer_id", "session_start", "last_sale", "false"
            )
        )
    customer_window = Window.partitionBy("customer_id").orderBy("first_sale")
    previous_end = F.max("last_sale").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("first_sale") <= previous_end + expr(
        f"INTERVAL {GAP_SECONDS} SECONDS"
    )
    affected_sessions = (
        intervals.withColumn(
            "starts", when(continues_session, None).otherwise(col("first_sale"))
        )
        .withColumn("session_start", F.max("starts").over(customer_window))
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_sale").alias("last_sale"), bool_or("is_fresh").alias("is_fresh")
        )
        .filter("is_fresh")
    )
    slots = explode(
        sequence(_session_slot("session_start"), _session_slot("last_sale"))
    )
    return Lookup(
        affected_sessions.select("customer_id", slots.alias("slot"), "session_start")
    )


def _aggregate_sessions(activity: DataFrame, slots: Lookup) -> DataFrame:
    """Aggregate the activity in the given slots into sessions."""
    return (
        slots.attach(activity, _SLOT_KEY, "inner")
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_sale").alias("last_sale"),
            F.sum("line_count").alias("line_count"),
            count_distinct("invoice_no").alias("invoice_count"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {"first_day": to_date("session_start"), "last_day": to_date("last_sale")}
        )
    )
