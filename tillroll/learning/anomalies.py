"""Invoice anomaly detection against customer and country baselines.

A mistyped quantity or price can push a product or a customer to the top of a ranking. Each invoice's
log-transformed features are compared with a leave-one-out baseline from its customer's *other* invoices, so an
outlier cannot mask itself. Baselines for customers with few invoices shrink towards their country's, and those
for small countries towards the global baseline.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.functions.text import clean_text
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.scans import add_running_sums
from tillroll.operators.skew import KeySalter
from tillroll.session import run_concurrently
from tillroll.workspace import materialize_with_metrics

# price_ratio is the largest ratio of a line's price to the geometric mean price of its product.
FEATURES = ("invoice_total", "line_count", "largest_quantity", "price_ratio")

# An invoice is anomalous if a feature is at least this many standard deviations above its expected value.
ANOMALY_THRESHOLD = 3.5

# Weight of the prior from the broader group, as an equivalent number of invoices.
_PRIOR_INVOICE_COUNT = 10

# Floor the standard deviation at about 10%, so that a small change in a constant pattern is not an outlier.
_MIN_VARIANCE = 0.01


def score_invoice_anomalies(lines: DataFrame) -> DataFrame:
    """Return every invoice with its features, ranked from 1 by descending ``score``, its largest feature z-score.

    ``reason`` names that feature and ``expected`` gives its baseline value. Scoring is one-sided, since an invoice
    that is too small distorts no ranking. An invoice that ships to several countries has a row for each.
    """
    moment_aggs = {
        name: F.expr(f"avg({expr})") for name, expr in _moment_expressions().items()
    }
    invoices, global_moments = materialize_with_metrics(
        _compute_invoice_features(lines), **moment_aggs
    )
    group_keys = ("country", "customer_id")
    sums = run_concurrently(
        lines.sparkSession,
        *(partial(_sum_moments_by_group, invoices, key) for key in group_keys),
    )
    with_baselines = invoices.withColumns(
        {name: lit(value).cast("double") for name, value in global_moments.items()}
    )
    for key, group_sums in zip(group_keys, sums):
        joined = group_sums.attach(
            with_baselines, [key], nulls_match=True, salting=KeySalter(invoices, [key])
        )
        with_baselines = joined.withColumns(_posterior_moments()).select(
            *with_baselines.columns
        )
    z_score_exprs = [
        f"""struct((ln({feature}) - mean_{feature})
                   / sqrt(greatest(square_{feature} - pow(mean_{feature}, 2), {_MIN_VARIANCE})) AS score,
                   '{feature}' AS reason, exp(mean_{feature}) AS expected)"""
        for feature in FEATURES
    ]
    scored = with_baselines.withColumn(
        "worst", F.expr(f"greatest({', '.join(z_score_exprs)})")
    ).selectExpr(
        *invoices.columns,
        "round(worst.score, 6) AS score",
        "worst.reason",
        "worst.expected",
    )
    ranked = add_running_sums(
        scored,
        [],
        [-col("score"), "customer_id", "invoice_no", "country"],
        review_rank=lit(1),
    )
    return ranked.selectExpr(
        "review_rank", *scored.columns, f"score >= {ANOMALY_THRESHOLD} AS is_unusual"
    )


def _compute_invoice_features(lines: DataFrame) -> DataFrame:
    sales = clean_strict(lines, "invoice_no").select(
        "customer_id",
        "invoice_no",
        "country",
        "stock_code",
        "quantity",
        "unit_price",
        "total_price",
    )
    price_lookup = Lookup(
        sales.groupBy("stock_code").agg(
            F.expr("exp(avg(ln(unit_price))) AS usual_price")
        )
    )
    return (
        price_lookup.attach(sales, ["stock_code"])
        .groupBy("customer_id", "invoice_no", clean_text("country").alias("country"))
        .agg(
            F.sum("total_price").alias("invoice_total"),
            count("*").alias("line_count"),
            F.max("quantity").alias("largest_quantity"),
            F.expr("coalesce(max(unit_price / usual_price), 1D) AS price_ratio"),
        )
    )


def _moment_expressions() -> dict[str, str]:
    first_moments = {f"mean_{feature}": f"ln({feature})" for feature in FEATURES}
    return first_moments | {
        f"square_{feature}": f"pow(ln({feature}), 2)" for feature in FEATURES
    }


def _sum_moments_by_group(invoices: DataFrame, group: str) -> Lookup:
    sums = [
        F.expr(f"sum({expr}) AS sum_{name}")
        for name, expr in _moment_expressions().items()
    ]
    return Lookup(invoices.groupBy(group).agg(count("*").alias("invoices"), *sums))


def _posterior_moments() -> dict[str, Column]:
    """Return expressions that update each prior moment with the joined group's leave-one-out sums."""
    prior_weight = _PRIOR_INVOICE_COUNT
    return {
        name: F.expr(
            f"(sum_{name} - {expr} + {prior_weight} * {name}) / (invoices - 1 + {prior_weight})"
        )
        for name, expr in _moment_expressions().items()
    }
