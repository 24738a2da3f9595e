"""Customer churn and spend predictions for the next quarter.

Both models are trained on the last quarter before the cutoff. Features are computed as of the start of that
quarter and labelled with its outcomes; the fitted model is then applied to features as of the cutoff. Sales
on or after the cutoff appear in the results only as ground truth for evaluation.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    to_date,
)

from tillroll.operators.cleaning import clean_strict
from tillroll.workspace import materialize_with_metrics

# Purchase days per day of tenure. The extra 30 days keep a new customer's first order from inflating the rate.
_PURCHASE_RATE = "purchase_days / (tenure_days + 30)"

# Logarithms and rates keep the features comparable between two and three quarters of history.
_FEATURES = (
    "log1p(recency_days)",
    f"ln({_PURCHASE_RATE})",
    f"log1p(recency_days * {_PURCHASE_RATE})",
    "log1p(recent_days)",
    "log1p(spend / purchase_days)",
    "1 / purchase_days",
)

_REGULARIZATION = 1e-3


def churn_scores(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's probability of buying nothing in the quarter from ``cutoff``, alongside the outcome."""
    snapshots = _build_customer_snapshots(lines, cutoff)
    if 0 < snapshots.lapsed < snapshots.examples:
        estimator = LogisticRegression(regParam=_REGULARIZATION, tol=1e-8)
        probability = 1 / (
            1
            + exp(
                -_fit_linear_model(
                    estimator, snapshots.earlier, "double(next_spend = 0)"
                )
            )
        )
    else:
        # Fall back to the Laplace-smoothed base rate when the training data does not contain both classes.
        probability = lit((snapshots.lapsed + 1) / (snapshots.examples + 2))
    return snapshots.current.select(
        "customer_id",
        "frequency",
        "recency_days",
        expr("next_spend = 0 AS churned"),
        probability.alias("churn_probability"),
    )


def spend_forecast(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's spend in the quarter from ``cutoff``, alongside the previous and actual spend.

    The model is fitted on log spend, so it targets the typical customer and a reseller cannot dominate it.
    """
    snapshots = _build_customer_snapshots(lines, cutoff)
    if snapshots.lapsed < snapshots.examples:
        estimator = LinearRegression(regParam=_REGULARIZATION, solver="normal")
        log_spend = _fit_linear_model(estimator, snapshots.earlier, "log1p(next_spend)")
        prediction = expm1(
            greatest(least(log_spend, lit(snapshots.largest_log_spend)), lit(0.0))
        )
    else:
        prediction = col("previous_spend").cast("double")
    return snapshots.current.select(
        "customer_id",
        "previous_spend",
        col("next_spend").alias("actual_spend"),
        prediction.alias("predicted_spend"),
    )


@dataclass(frozen=True)
class _CustomerSnapshots:
    """Customer snapshots at the cutoff (for scoring) and a quarter earlier (for training), with summary metrics."""

    current: DataFrame
    earlier: DataFrame
    examples: int
    lapsed: int
    largest_log_spend: float | None


def _build_customer_snapshots(lines: DataFrame, cutoff: date) -> _CustomerSnapshots:
    daily_sales = (
        clean_strict(lines, "invoice_date")
        .groupBy("customer_id", to_date("invoice_date").alias("day"))
        .agg(count("*").alias("sales"), F.sum("total_price").alias("amount"))
    )
    is_past = "day < origin"
    is_recent = "day < origin AND day >= add_months(origin, -3)"
    features = (
        daily_sales.selectExpr(
            "*",
            f"explode(array(DATE'{cutoff}', add_months(DATE'{cutoff}', -3))) AS origin",
        )
        .groupBy("customer_id", "origin")
        .agg(
            expr(
                f"min(datediff(origin, day)) FILTER (WHERE {is_past}) AS recency_days"
            ),
            expr("max(datediff(origin, day)) AS tenure_days"),
            expr(f"count_if({is_past}) AS purchase_days"),
            expr(f"count_if({is_recent}) AS recent_days"),
            expr(f"sum(IF({is_past}, sales, 0)) AS frequency"),
            expr(f"double(sum(IF({is_past}, amount, 0))) AS spend"),
            expr(f"sum(IF({is_recent}, amount, 0)) AS previous_spend"),
            expr(
                "sum(IF(day >= origin AND day < add_months(origin, 3), amount, 0)) AS next_spend"
            ),
        )
        .filter("purchase_days > 0")
    )
    is_training = f"origin < DATE'{cutoff}'"
    snapshots, metrics = materialize_with_metrics(
        features,
        examples=expr(f"count_if({is_training})"),
        lapsed=expr(f"count_if({is_training} AND next_spend = 0)"),
        largest_log_spend=expr("max(log1p(spend))"),
    )
    return _CustomerSnapshots(
        snapshots.filter(f"NOT {is_training}"), snapshots.filter(is_training), **metrics
    )


def _fit_linear_model(
    estimator: LogisticRegression | LinearRegression, train_df: DataFrame, label: str
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression over the input columns."""
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    model = estimator.fit(
        train_df.select(features.alias("features"), expr(label).alias("label"))
    )
    terms = [
        f"({float(weight)!r}D) * ({feature})"
        for weight, feature in zip(model.coefficients, _FEATURES)
    ]
    return expr(" + ".join(terms)) + model.intercept
