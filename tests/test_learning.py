"""Evaluate the ML models against simple baselines on held-out sales."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when, xxhash64

from tests.support import frame, make_order_line, collect_sorted_rows, query_duckdb
from tillroll.learning import anomalies, demand, offers, outlook, queries, segments
from tillroll.learning.queries import LAST_FOUR_WEEKS, LAST_QUARTER
from tillroll.sources.tables import read_table
from tillroll.specs import load_sql


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_rfm_clusters_have_lower_inertia_than_spend_quintiles(spark, medium_tables):
    customers = queries.rfm_clusters(spark, medium_tables).toPandas()
    log_features = np.log1p(customers[["recency_days", "frequency", "monetary"]])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            np.square(features - features.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.monetary.is_monotonic_increasing
    )
    assert np.mean(nearest_centroid == customers.segment) >= 0.95
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        (customers.monetary.rank(method="first") - 1) * 5 // len(features)
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_distinct_rfm_profiles_get_separate_segments_up_to_cluster_count(
    spark, different
):
    rows = [
        make_order_line(customer_id=i, quantity=i + 1 if i < different else 1)
        for i in range(400)
    ]
    result = segments.assign_rfm_segments(
        frame(spark, "order_lines", rows), date(2024, 1, 1)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result.select("monetary", "recency_days", "segment").distinct()
        )
    ] == [(0, segment) for segment in range(different)]


def test_churn_model_beats_constant_baseline_and_is_comparable_to_recency_auc(
    spark, medium_tables
):
    scores = queries.churn_scores(spark, medium_tables).toPandas()
    churned = scores.churned

    def compute_auc(score):
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert np.mean(np.square(scores.churn_probability - churned)) <= 0.9 * churned.var(
        ddof=0
    )
    assert (
        compute_auc(scores.churn_probability) >= compute_auc(scores.recency_days) - 0.03
    )


def test_spend_forecast_beats_previous_quarter_and_constant_baselines(
    spark, medium_tables
):
    log_spend = np.log1p(
        queries.customer_spend_forecast(spark, medium_tables).toPandas()
    )
    baselines = root_mean_square(
        log_spend.previous_spend - log_spend.actual_spend
    ), log_spend.actual_spend.std(ddof=0)
    assert root_mean_square(
        log_spend.predicted_spend - log_spend.actual_spend
    ) <= 0.95 * min(baselines)


def test_demand_forecast_beats_last_week_and_zero_baselines(spark, medium_tables):
    forecast = queries.demand_forecast(spark, medium_tables).toPandas()
    baselines = root_mean_square(
        forecast.last_week_units - forecast.actual_units
    ), root_mean_square(forecast.actual_units)
    assert root_mean_square(forecast.forecast_units - forecast.actual_units) < min(
        baselines
    )


def test_blend_weights_favour_lower_error_and_are_non_negative():
    assert demand.fit_blend_weights([[1, 0], [0, 3]]) == pytest.approx(
        [0.75, 0.25], abs=1e-4
    )
    assert demand.fit_blend_weights([[1, 1.9], [1.9, 4]]) == pytest.approx([1, 0])
    assert demand.fit_blend_weights([[0, 0], [0, 0]]) == pytest.approx([0.5, 0.5])


NON_PREDICTION_SQL = {
    queries.churn_scores: """
        SELECT customer_id, count(*) FILTER (d < '2024-10-01'), DATE '2024-10-01' - max(d) FILTER (d < '2024-10-01'),
               NOT bool_or(d BETWEEN '2024-10-01' AND '2024-12-31')
        FROM dated GROUP BY customer_id HAVING min(d) < '2024-10-01'""",
    queries.customer_spend_forecast: """
        SELECT customer_id, sum(IF(d BETWEEN '2024-07-01' AND '2024-09-30', amount, 0))::DOUBLE,
               sum(IF(d BETWEEN '2024-10-01' AND '2024-12-31', amount, 0))::DOUBLE
        FROM dated GROUP BY customer_id HAVING min(d) < '2024-10-01'""",
    queries.demand_forecast: """
        SELECT stock_code, monday, sum(IF(d BETWEEN '2024-11-25' AND '2024-12-01', quantity, 0)),
               sum(IF(d BETWEEN monday AND monday + 6, quantity, 0))
        FROM (SELECT *, DATE '2024-12-02' + unnest([0, 7, 14, 21]) AS monday FROM dated WHERE stock_code NOTNULL)
        GROUP BY stock_code, monday HAVING min(d) < '2024-12-02'""",
}


@pytest.mark.parametrize("query", NON_PREDICTION_SQL)
def test_edge_cases_produce_exact_actuals_and_valid_predictions(
    spark, awkward_tables, query
):
    dated_sales_cte = "WITH @sales, dated AS (SELECT *, invoice_date::DATE AS d FROM sales WHERE invoice_date NOTNULL)"
    expected_rows = query_duckdb(
        awkward_tables, dated_sales_cte + NON_PREDICTION_SQL[query]
    )
    for row, expected in zip(
        collect_sorted_rows(query(spark, awkward_tables)), expected_rows, strict=True
    ):
        assert row[:-1] == tuple(
            pytest.approx(value, 1e-13) if isinstance(value, float) else value
            for value in expected
        )
        assert 0 <= row[-1] < math.inf


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (outlook.churn_scores, LAST_QUARTER, ["customer_id", "churn_probability"]),
        (outlook.spend_forecast, LAST_QUARTER, ["customer_id", "predicted_spend"]),
        (
            offers.product_offers,
            LAST_QUARTER,
            ["customer_id", "offer_rank", "stock_code", "score"],
        ),
        (demand.demand_forecast, LAST_FOUR_WEEKS, ["stock_code", "forecast_units"]),
    ],
)
def test_no_data_leakage_from_sales_after_cutoff(
    spark, small_tables, model, cutoff, columns
):
    lines = read_table(spark, small_tables, "order_lines")
    train_only_predictions = collect_sorted_rows(
        model(lines.where(to_date("invoice_date") < cutoff).repartition(3), cutoff),
        *columns,
    )
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in train_only_predictions
    ]
    assert (
        train_only_predictions
        and collect_sorted_rows(model(lines, cutoff), *columns) == expected
    )


def test_churn_and_spend_use_fallbacks_without_training_history(spark):
    lines = frame(
        spark, "order_lines", [make_order_line(invoice_date="2024-09-30 23:59")]
    )
    assert collect_sorted_rows(outlook.churn_scores(lines, LAST_QUARTER)) == [
        (1, 1, 1, True, 0.5)
    ]
    assert collect_sorted_rows(outlook.spend_forecast(lines, LAST_QUARTER)) == [
        (1, 2.5, 0, 2.5)
    ]


def get_purchases(tables, date_filter):
    purchases = defaultdict(set)
    sql = f"WITH @sales SELECT customer_id, stock_code FROM sales WHERE stock_code NOTNULL AND {date_filter}"
    for customer, code in query_duckdb(tables, sql):
        purchases[customer].add(code)
    return purchases


def get_validated_recommendations(spark, tables, past_purchases):
    """Return the recommended products for each customer.

    Asserts that each customer gets as many unpurchased products as possible, up to 10, ranked by descending score.
    """
    catalogue = set().union(*past_purchases.values())
    recommendations = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        queries.product_recommendations(spark, tables)
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == {
        customer for customer, codes in past_purchases.items() if codes != catalogue
    }
    for customer, rows in recommendations.items():
        (ranks, codes, scores), candidates = (
            zip(*rows),
            catalogue - past_purchases[customer],
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(codes)) == len(codes)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer: {row[1] for row in rows} for customer, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    past_purchases = get_purchases(medium_tables, "invoice_date < '2024-10-01'")
    holdout_purchases = get_purchases(medium_tables, "invoice_date >= '2024-10-01'")
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    popular_products = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )
    baseline = {
        customer: [code for code in popular_products if code not in codes][:10]
        for customer, codes in past_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            len(holdout_purchases[customer].intersection(codes))
            for customer, codes in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, medium_tables, past_purchases)
    ) >= 1.5 * count_hits(baseline)


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_fill_top_k_unless_catalogue_is_exhausted(
    spark, awkward_tables
):
    assert get_validated_recommendations(
        spark,
        awkward_tables,
        get_purchases(awkward_tables, "invoice_date < '2024-10-01'"),
    )


def test_injected_price_errors_are_flagged_as_anomalies(spark, medium_tables):
    lines = read_table(spark, medium_tables, "order_lines")
    normal_invoices = anomalies.score_invoice_anomalies(lines).where(
        "score BETWEEN 0 AND 1 AND line_count > 3"
    )
    sampled_ids = [
        row.invoice_no
        for row in normal_invoices.orderBy(xxhash64("invoice_no")).take(40)
    ]
    corrupted_price = when(
        col("invoice_no").isin(sampled_ids), col("unit_price") * 100
    ).otherwise(col("unit_price"))
    ranked = anomalies.score_invoice_anomalies(
        lines.withColumn("unit_price", corrupted_price)
    ).toPandas()
    corrupted_invoices = ranked[ranked.invoice_no.isin(sampled_ids)]
    assert sorted(ranked.review_rank) == list(range(1, len(ranked) + 1))
    assert (
        corrupted_invoices.is_unusual.mean() >= 0.9 and ranked.is_unusual.mean() <= 0.03
    )
    assert (corrupted_invoices.reason == "price_ratio").mean() >= 0.8


def test_invoices_with_a_tenfold_price_are_flagged(spark, medium_tables):
    outliers = query_duckdb(medium_tables, load_sql("analytics", "price_outliers"))
    overpriced = {
        invoice
        for invoice, *_, direction, _ in outliers
        if invoice and direction == "high"
    }
    flagged = {
        row.invoice_no
        for row in queries.unusual_invoices(spark, medium_tables)
        .where("is_unusual")
        .collect()
    }
    assert overpriced and len(overpriced & flagged) >= 0.9 * len(overpriced)


def test_large_order_is_anomalous_only_for_low_volume_customer(spark):
    typical_orders = [
        (customer, 500 if customer == 0 else 2 + i % 2)
        for customer in range(20)
        for i in range(60)
    ]
    rows = [
        make_order_line(
            invoice_no=str(i), customer_id=customer, quantity=quantity, country=None
        )
        for i, (customer, quantity) in enumerate([*typical_orders, (1, 500)])
    ]
    flagged = anomalies.score_invoice_anomalies(
        frame(spark, "order_lines", rows)
    ).where("is_unusual")
    assert collect_sorted_rows(
        flagged, "review_rank", "customer_id", "largest_quantity"
    ) == [(1, 1, 500)]
