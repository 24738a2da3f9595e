"""Customer analytics: spend, RFM scores, retention and purchase frequency.

Order lines are always pre-aggregated by customer and day, month or quarter. This bounds the size of
per-customer window partitions, even for a skewed key such as a reseller with a third of all lines.
"""

import operator
from collections.abc import Iterable
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    median,
    to_date,
    trunc,
)

from tillroll.functions.times import month_start, calendar_month_diff
from tillroll.operators.cleaning import clean_basic, clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.metrics import compute_customer_metrics
from tillroll.operators.ranking import nulls_last_order, top_n
from tillroll.operators.scans import exact_quantiles, add_running_sums
from tillroll.workspace import materialize

_QUINTILES = {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}


def get_top_spenders(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders among the customer metrics, after basic cleaning."""
    sort_order = nulls_last_order("-monetary", "customer_id", "country")
    return top_n(
        compute_customer_metrics(clean_basic(lines)), sort_order, n, "spend_rank"
    )


def compute_rfm_metrics(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Compute days since the last sale, sale count and total spend per customer, across countries."""
    return (
        clean_strict(lines, "invoice_date")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"datediff(DATE'{as_of_date}', date(max(invoice_date))) AS recency_days"
            ),
            count("*").alias("frequency"),
            F.sum("total_price").alias("monetary"),
        )
    )


def compute_rfm_scores(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Score each customer from 1 to 5 on each RFM metric by the share of customers who rank strictly lower.

    Scoring needs only four exact quintile boundaries per metric, which avoids a global sort of customers.
    """
    rfm_metrics = materialize(compute_rfm_metrics(lines, as_of_date))
    metric_exprs = {"r": "-recency_days", "f": "frequency", "m": "monetary"}
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS decimal(38,4))"
        for name, expr in metric_exprs.items()
    )
    histogram = (
        rfm_metrics.selectExpr(f"stack(3, {stack_args}) AS (measure, merit)")
        .groupBy("measure", "merit")
        .count()
    )
    quantiles = exact_quantiles(
        histogram, ["measure"], "merit", "count", _QUINTILES
    ).collect()
    boundaries = {
        row.measure: [lit(row[name]) for name in _QUINTILES] for row in quantiles
    }
    scores = {
        f"{name}_score": _assign_quintile(F.expr(expr), boundaries.get(name, ()))
        for name, expr in metric_exprs.items()
    }
    return rfm_metrics.withColumns(scores).withColumn("rfm_code", concat(*scores))


def compute_spend_band_migration(lines: DataFrame) -> DataFrame:
    """Count quarter-over-quarter customer transitions between spend quintiles. Band 0 means no sales."""
    quarter = trunc(to_date("invoice_date"), "quarter").alias("quarter")
    spend = materialize(
        clean_strict(lines, "invoice_date")
        .groupBy("customer_id", quarter)
        .agg(F.sum("total_price").alias("spend"))
    )
    boundaries = exact_quantiles(
        spend.groupBy("quarter", "spend").count(),
        ["quarter"],
        "spend",
        "count",
        _QUINTILES,
    )
    quarters = boundaries.selectExpr(
        "*",
        "min(quarter) OVER () AS first_quarter",
        "max(quarter) OVER () AS last_quarter",
    )
    banded = (
        Lookup(quarters)
        .attach(spend, ["quarter"])
        .withColumn("band", _assign_quintile(col("spend"), map(col, _QUINTILES)))
    )
    stacked = banded.selectExpr(
        "*",
        """stack(2, quarter, 0, band, false, add_months(quarter, 3), band, 0, true)
           AS (quarter_start, from_band, to_band, is_before)""",
    )
    transitions = (
        stacked.filter(
            "quarter_start > first_quarter AND quarter_start <= last_quarter"
        )
        .groupBy("quarter_start", "customer_id")
        .agg(
            F.max("from_band").alias("from_band"),
            F.max("to_band").alias("to_band"),
            F.expr("sum(IF(is_before, spend, 0)) AS before"),
            F.expr("sum(IF(is_before, 0, spend)) AS after"),
        )
    )
    return transitions.groupBy("quarter_start", "from_band", "to_band").agg(
        count("*").alias("customer_count"),
        F.sum("before").alias("spend_before"),
        F.sum("after").alias("spend_after"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    customer_months = (
        clean_strict(lines, "invoice_date")
        .groupBy("customer_id", month_start("invoice_date").alias("sale_month"))
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = customer_months.groupBy(
        "cohort_month",
        calendar_month_diff("sale_month", "cohort_month").alias("months_since"),
    ).agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    return cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    ).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def compute_customer_growth(lines: DataFrame) -> DataFrame:
    """Count active customers (new, retained and won back) and lapsed customers per month."""
    activity = clean_strict(lines, "invoice_date").select(
        "customer_id", month_start("invoice_date").alias("month")
    )
    previous_active_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = (
        activity.distinct()
        .withColumn("previous", previous_active_month)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            F.expr("count_if(previous IS NULL) AS new"),
            F.expr("count_if(previous = add_months(month, -1)) AS retained"),
        )
    )
    gap_months = coalesce(
        calendar_month_diff(lead("month").over(Window.orderBy("month")), "month") - 1,
        lit(0),
    )
    gap_filled = (
        monthly_counts.withColumn("gap", gap_months)
        .selectExpr("*", "explode(sequence(0, gap)) AS offset")
        .selectExpr(
            "add_months(month, offset) AS sale_month",
            *(
                f"IF(offset = 0, {status}, 0) AS {status}_customers"
                for status in ("active", "new", "retained")
            ),
        )
    )
    return gap_filled.selectExpr(
        "*",
        "active_customers - new_customers - retained_customers AS won_back_customers",
        "lag(active_customers, 1, 0) OVER (ORDER BY sale_month) - retained_customers AS lapsed_customers",
    )


def compute_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Summarize days between purchases per repeat customer and estimate the next purchase date from the median."""
    purchase_days = (
        clean_strict(lines, "invoice_date")
        .selectExpr("customer_id", "date(invoice_date) AS day")
        .distinct()
    )
    gap = datediff(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    gap_stats = (
        purchase_days.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            F.max("day").alias("last_date"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
    return gap_stats.filter("purchase_days > 1").selectExpr(
        "*", "date_add(last_date, int(ceil(median_gap))) AS due_date"
    )


def compute_invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sales by invoice, adding an order sequence number and running spend per customer."""
    group_keys = ("customer_id", "invoice_no")
    invoices = (
        clean_strict(lines, "invoice_no")
        .groupBy(*group_keys)
        .agg(
            F.min("invoice_date").alias("invoice_time"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("invoice_total"),
        )
    )
    sort_order = [isnull("invoice_time"), "invoice_time", "invoice_no"]
    sequenced = add_running_sums(
        invoices,
        ["customer_id"],
        sort_order,
        order_no=lit(1),
        running_spend="invoice_total",
    )
    return sequenced.select(*invoices.columns, "order_no", "running_spend")


def _assign_quintile(value: Column, boundaries: Iterable[Column]) -> Column:
    # A value exceeds at least k/5 of all values if and only if it exceeds the value at rank ceil(k * n / 5).
    return reduce(
        operator.add,
        ((value > boundary).cast("int") for boundary in boundaries),
        lit(1),
    )
