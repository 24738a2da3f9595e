"""Data quality audits for raw order lines and the effects of cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from tillroll.functions.money import line_total, sum_or_zero
from tillroll.functions.text import clean_text
from tillroll.functions.times import month_start
from tillroll.operators.calendar import fill_missing_days
from tillroll.operators.cleaning import (
    clean_basic,
    clean_strict,
    is_basic_line,
    is_sale,
    is_positive,
    all_not_null,
)
from tillroll.operators.countries import deduplicate_country_tiers
from tillroll.operators.gates import (
    EXPECTED_LINES,
    QUALITY_GATE_COLUMNS,
    line_gate_counts,
    require_columns,
)
from tillroll.operators.metrics import ACCOUNT_KEY
from tillroll.workspace import materialize_with_metrics

# Weekday baselines below this line count are too sparse for anomaly detection.
SPARSE_BASELINE = 10


def gate_report(lines_df: DataFrame) -> DataFrame:
    """Compute quality gate counts and verdicts for the raw, basic and strict stages in a single scan."""
    require_columns(
        lines_df,
        ("customer_id", "description", "invoice_date", "quantity", "unit_price"),
        "raw lines",
    )
    stages = {"raw": lit(True), "basic": is_basic_line(), "strict": is_sale()}
    reports = [
        struct(lit(name).alias("stage"), *line_gate_counts(predicate))
        for name, predicate in stages.items()
    ]
    counts_df = lines_df.withColumn("total_price", line_total()).agg(
        array(*reports).alias("stages")
    )
    null_count_sql = " + ".join(f"null_{name}" for name in QUALITY_GATE_COLUMNS)
    return counts_df.select(inline("stages")).selectExpr(
        "*",
        f"""CASE WHEN row_count = 0 THEN 'empty'
                 WHEN bad_quantity > 0 THEN 'bad_quantity'
                 WHEN bad_price > 0 THEN 'bad_price'
                 WHEN {null_count_sql} > 0 OR row_count < {EXPECTED_LINES} THEN 'warning'
                 ELSE 'ok' END AS verdict""",
    )


def cleaning_losses(lines_df: DataFrame) -> DataFrame:
    """Summarize the line counts and amounts retained, or dropped by each strict cleaning rule, per landing month."""
    outcome = (
        when(~all_not_null("customer_id"), "no_customer")
        .when(~all_not_null("description"), "no_description")
        .when(col("quantity") < 0, "return")
        .when(~is_positive("quantity"), "no_quantity")
        .when(~is_positive("unit_price"), "no_price")
        .otherwise("kept")
    )
    totals_df = lines_df.groupBy(
        month_start("landed_at").alias("landing_month"), outcome.alias("outcome")
    ).agg(count("*").alias("line_count"), sum_or_zero(line_total()).alias("amount"))
    return totals_df.selectExpr(
        "*",
        "line_count / sum(line_count) OVER (PARTITION BY landing_month) AS line_share",
    )


def variant_reconciliation(lines_df: DataFrame) -> DataFrame:
    """Return accounts where basic and strict cleaning differ, with both sets of metrics and line counts by cause."""
    basic_df = clean_basic(lines_df).withColumns(
        {"amount": line_total(), "is_sale": is_sale()}
    )
    comparison_df = basic_df.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("basic_frequency"),
        count_if("is_sale").alias("strict_frequency"),
        sum_or_zero("amount").alias("basic_monetary"),
        sum_or_zero("amount", col("is_sale")).alias("strict_monetary"),
        expr("count_if(description IS NULL) AS undescribed_lines"),
        expr("count_if(description IS NOT NULL AND NOT is_sale) AS unpriced_lines"),
        expr(
            "NOT max(invoice_date) <=> max(invoice_date) FILTER (WHERE is_sale) AS recency_differs"
        ),
    )
    return comparison_df.filter("basic_frequency > strict_frequency")


def tier_coverage(lines_df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Report the tier lookup match type and revenue share for each country spelling."""
    country_totals_df, metrics = materialize_with_metrics(
        clean_strict(lines_df)
        .groupBy("country")
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("total_price").alias("revenue"),
        ),
        revenue=F.sum("revenue").cast("double"),
    )
    exact_df = deduplicate_country_tiers(tiers, "exact").selectExpr(
        "country", "listed_country AS as_spelled"
    )
    normalized_df = deduplicate_country_tiers(tiers, "normalized").selectExpr(
        "country AS key", "listed_country AS as_cleaned"
    )
    joined_df = country_totals_df.join(exact_df, "country", "left").join(
        normalized_df, clean_text("country") == col("key"), "left"
    )
    return joined_df.selectExpr(
        "country",
        """CASE WHEN as_spelled IS NOT NULL THEN 'exact'
                WHEN as_cleaned IS NOT NULL THEN 'cleaned'
                ELSE 'none' END AS match_kind""",
        "coalesce(as_spelled, as_cleaned) AS listed_country",
        "line_count",
        "customer_count",
        "revenue",
    ).withColumn(
        "revenue_share", col("revenue").cast("double") / lit(metrics["revenue"])
    )


def volume_anomalies(lines_df: DataFrame) -> DataFrame:
    """Compare each country's daily line count with the median for that weekday over the previous four weeks."""
    raw_counts_df = (
        lines_df.filter(all_not_null("invoice_date", "country"))
        .groupBy("country", to_date("invoice_date").alias("sale_date"))
        .count()
    )
    daily_df = raw_counts_df.groupBy(
        clean_text("country").alias("country"), "sale_date"
    ).agg(F.sum("count").alias("line_count"))
    daily_df, metrics = materialize_with_metrics(
        daily_df, last_date=F.max("sale_date").cast("string")
    )
    end_date = lit(metrics["last_date"]).cast("date")
    filled_df = fill_missing_days(daily_df, ["country"], "sale_date", end_date)
    country_window = Window.partitionBy("country").orderBy("sale_date")
    same_weekday_counts = array(
        *(lag("line_count", days).over(country_window) for days in (7, 14, 21, 28))
    )
    baseline_df = (
        filled_df.withColumn("earlier", sort_array(same_weekday_counts))
        .filter("earlier[0] IS NOT NULL")
        .selectExpr(
            "country",
            "sale_date",
            "line_count",
            "(earlier[1] + earlier[2]) / 2 AS baseline",
        )
    )
    return baseline_df.selectExpr(
        "*",
        f"""CASE WHEN baseline < {SPARSE_BASELINE} THEN 'sparse'
                 WHEN line_count < baseline / 2 THEN 'low'
                 WHEN line_count > baseline * 2 THEN 'high'
                 ELSE 'ok' END AS status""",
    )


def delivery_timeliness(lines_df: DataFrame) -> DataFrame:
    """Report volume and freshness for every calendar day from the first delivery to the last.

    A day is ``missing`` if no data landed, and ``stale`` if none of its lines were invoiced that day or the day
    before: the feed ran, but the nightly jobs received no new sales.
    """
    daily_df = lines_df.groupBy(to_date("landed_at").alias("landing_date")).agg(
        count_distinct("source_file").alias("file_count"),
        count("*").alias("line_count"),
        expr(
            "count_if(datediff(date(landed_at), date(invoice_date)) <= 1) AS fresh_lines"
        ),
    )
    return fill_missing_days(daily_df, [], "landing_date").selectExpr(
        "*",
        "CASE WHEN line_count = 0 THEN 'missing' WHEN fresh_lines = 0 THEN 'stale' ELSE 'ok' END AS status",
    )
