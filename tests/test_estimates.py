"""Check that sketches and samples match exact results within their error bounds."""

import math

import pytest

from tests.support import frame, collect_sorted_rows, query_duckdb
from tillroll.analytics import queries, sampling
from tillroll.sources.tables import read_table


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_frequent_products(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {code for code, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for code, estimate, reported_total in estimates:
        assert reported_total == total and exact_counts[code] >= 0.001 * total
        assert abs(estimate - exact_counts[code]) <= math.ceil(0.0005 * total)


def test_sample_contains_all_rows_for_ten_percent_of_customers(spark, tables):
    query = """SELECT customer_id, count(*), min(invoice_date), max(invoice_date)
        FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    all_customers = query_duckdb(tables, query)
    sampled_customers = collect_sorted_rows(queries.sample_customers(spark, tables))
    assert set(sampled_customers) <= set(all_customers)
    assert (
        abs(len(sampled_customers) - len(all_customers) / 10)
        <= 1.5 * math.sqrt(len(all_customers)) + 1
    )


def test_sample_membership_depends_only_on_customer_id(spark, awkward_tables, tmp_path):
    lines_df = read_table(spark, awkward_tables, "order_lines")
    sample_df = sampling.write_customer_sample(lines_df, str(tmp_path / "all"))
    subset_sample_df = sampling.write_customer_sample(
        lines_df.filter("customer_id > 50").repartition(3), str(tmp_path / "some")
    )
    assert sample_df.dtypes == lines_df.dtypes
    assert (
        collect_sorted_rows(subset_sample_df)
        == collect_sorted_rows(sample_df.filter("customer_id > 50"))
        != []
    )
