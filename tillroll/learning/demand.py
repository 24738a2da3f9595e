"""Weekly demand forecasts per product, using a weighted blend of short and long trailing averages.

Most products sell too rarely for a model of their own, so one blend is fitted across all products by
backtesting. Its weights are non-negative and sum to 1: with less than a full seasonal cycle of history,
extrapolating a trend would extend a seasonal peak past its end.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.operators.cleaning import clean_strict
from tillroll.workspace import materialize

# Window sizes of the trailing averages, in weeks.
WINDOW_WEEKS = (1, 4, 13, 26)

_NUM_BACKTESTS = 4


def demand_forecast(lines: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Forecast weekly units from ``cutoff`` for previously sold products, alongside last week's and actual units."""
    week = expr(f"int(floor(datediff(date(invoice_date), DATE'{cutoff}') / 7)) AS week")
    weekly_sales = materialize(
        clean_strict(lines, "invoice_date", "stock_code")
        .groupBy("stock_code", week)
        .agg(F.sum("quantity").alias("units"))
    )
    weights = fit_blend_weights(
        _backtest_error_products(weekly_sales.filter("week < 0"), weeks)
    )
    forecast_sql = " + ".join(
        f"{weight!r}D * {_sum_units_sql(-window, 0)} / {window}"
        for weight, window in zip(weights, WINDOW_WEEKS)
    )
    products = weekly_sales.groupBy("stock_code").agg(
        F.min("week").alias("first_week"),
        expr(f"{_sum_units_sql(-1, 0)} AS last_week_units"),
        expr(
            f"array({', '.join(_sum_units_sql(offset, offset + 1) for offset in range(weeks))}) AS actuals"
        ),
        expr(f"{forecast_sql} AS forecast_units"),
    )
    return (
        products.filter("first_week < 0")
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual_units)")
        .selectExpr(
            "stock_code",
            f"date_add(DATE'{cutoff}', 7 * ahead) AS week_start",
            "last_week_units",
            "actual_units",
            "forecast_units",
        )
    )


def fit_blend_weights(error_products: Sequence[Sequence[float]]) -> list[float]:
    """Return the non-negative weights, summing to 1, that minimize the blend's squared error.

    ``error_products[i][j]`` sums the products of two forecasts' errors. The optimal blend is the unconstrained
    optimum over some subset of the forecasts, and there are few enough to search all subsets.
    """
    gram_matrix = np.array(error_products)
    num_forecasts = len(gram_matrix)
    gram_matrix = gram_matrix + np.eye(num_forecasts) * (
        1e-6 * np.trace(gram_matrix) + 1e-12
    )
    candidates = []
    for subset_size in range(1, num_forecasts + 1):
        for subset in map(list, combinations(range(num_forecasts), subset_size)):
            weights = np.zeros(num_forecasts)
            weights[subset] = np.linalg.solve(
                gram_matrix[np.ix_(subset, subset)], np.ones(subset_size)
            )
            if (weights >= 0).all():
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ gram_matrix @ weights).tolist()


def _sum_units_sql(start_week: int, end_week: int) -> str:
    return f"sum(IF(week >= {start_week} AND week < {end_week}, units, 0))"


def _backtest_error_products(history: DataFrame, weeks: int) -> list[list[float]]:
    """Backtest each trailing average at earlier cutoffs and sum the pairwise products of their errors.

    Errors are scaled by the square root of a product's level, as for Poisson noise, so best sellers do not dominate.
    """
    backtests = (
        history.selectExpr("*", f"explode(sequence(1, {_NUM_BACKTESTS})) AS replay")
        .withColumn("week", expr(f"week + replay * {weeks}"))
        .filter(f"week >= {-WINDOW_WEEKS[-1]} AND week < {weeks}")
    )
    level = f"{_sum_units_sql(-WINDOW_WEEKS[-1], 0)} / {WINDOW_WEEKS[-1]}"
    errors = [
        f"({_sum_units_sql(-window, 0)} / {window} - {_sum_units_sql(0, weeks)} / {weeks}) / sqrt(1 + {level})"
        for window in WINDOW_WEEKS
    ]
    per_product = backtests.groupBy("stock_code", "replay").agg(
        expr(f"array({', '.join(errors)}) AS error")
    )
    indices = range(len(WINDOW_WEEKS))
    matrix_rows = [
        ", ".join(f"coalesce(sum(error[{i}] * error[{j}]), 0D)" for j in indices)
        for i in indices
    ]
    return list(
        per_product.selectExpr(*(f"array({row})" for row in matrix_rows)).first()
    )
