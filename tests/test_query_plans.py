"""Test the physical plan properties that the jobs rely on at scale."""

import pytest

from tillroll.analytics import queries as analytics
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.metrics import get_top_products
from tillroll.plans import ingest
from tillroll.plans import queries as plans
from tillroll.plans.staging import stage_customers
from tillroll.quality import queries as quality
from tillroll.session import session_settings
from tillroll.sinks.parquet import replace_parquet
from tillroll.sources.order_records import (
    parse_records,
    parse_records_by_header,
    read_records,
)
from tillroll.sources.tables import read_table, table_path

# The JVM does not JIT-compile methods above this size, so they run several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_products_uses_predicate_pushdown_column_pruning_and_partial_group_limit(
    spark, small_tables, plan_of
):
    plan = plan_of(
        get_top_products(
            clean_strict(read_table(spark, small_tables, "order_lines")), strict=True
        )
    )
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "invoice_no" not in plan and "Join" not in plan
    assert "row_number(), 5, Partial" in plan


def test_staging_deduplicates_customers_before_shuffle(spark, small_tables, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        stage_customers(read_table(spark, small_tables, "customer_loads"))
    )


def test_non_redelivered_lines_bypass_shuffle_join_with_large_lookup(
    spark, small_tables, plan_of
):
    assert "hashpartitioning" not in plan_of(
        plans.drop_redelivered_invoices(spark, small_tables)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        plan = plan_of(plans.drop_redelivered_invoices(spark, small_tables), "simple")
    bypass_plan, _, join_plan = plan.partition("SortMergeJoin")
    assert "stock_code" in bypass_plan.partition("FileScan")[2]
    assert "hashpartitioning(invoice_no" not in bypass_plan and "_salt" in join_plan
    assert all(
        "_bits" in node for node in plan.splitlines() if "BroadcastHashJoin" in node
    )


@pytest.mark.parametrize(
    "query", [plans.sales_at_customer_version, analytics.price_outliers]
)
def test_lines_are_shuffled_and_salted_only_if_the_lookup_is_large(
    spark, small_tables, plan_of, query
):
    assert "hashpartitioning" not in plan_of(query(spark, small_tables))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        plan = plan_of(query(spark, small_tables))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.column_profile,
        quality.validate_lines,
        analytics.customer_growth,
        analytics.price_history,
        analytics.revenue_bridge,
        analytics.rolling_revenue,
    ],
)
def test_order_lines_are_scanned_once(spark, small_tables, plan_of, query):
    assert plan_of(query(spark, small_tables), "simple").count("FileScan") == 1


def test_product_names_are_cleaned_only_after_aggregation(spark, small_tables, plan_of):
    before_shuffle, _, after_shuffle = plan_of(
        analytics.product_dimension(spark, small_tables)
    ).partition(") Exchange")
    assert "upper(" in after_shuffle and "upper(" not in before_shuffle


def test_csv_parser_codegen_fits_jit_limit(spark, small_tables, plan_of):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan_of(
            parse_records(read_records(spark, table_path(small_tables, "order_csv"))),
            "codegen",
        )
    method_sizes = [
        int(part.split(";")[0])
        for part in generated_code.split("maxMethodCodeSize:")[1:]
    ]
    assert 0 < max(method_sizes) < MAX_JIT_METHOD_BYTES


def test_header_parser_resolves_columns_once_per_file_and_fits_jit_limit(
    spark, small_tables, plan_of, monkeypatch
):
    captured_plans = []

    def parse_and_explain(records):
        parsed = parse_records_by_header(records)
        captured_plans.append(plan_of(parsed, "codegen"))
        return parsed

    monkeypatch.setattr(ingest, "parse_records_by_header", parse_and_explain)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans.ingest_by_header(spark, small_tables)
    (generated_code,) = captured_plans
    method_sizes = [
        int(part.split(";")[0])
        for part in generated_code.split("maxMethodCodeSize:")[1:]
    ]
    assert 0 < max(method_sizes) < MAX_JIT_METHOD_BYTES
    assert "array_position" not in generated_code


def test_ingest_by_header_parses_once_for_all_outputs(
    spark, small_tables, plan_of, monkeypatch
):
    captured_plans = []

    def explain_and_replace(df, path):
        captured_plans.append(plan_of(df))
        return replace_parquet(df, path)

    monkeypatch.setattr(ingest, "replace_parquet", explain_and_replace)
    assert plans.ingest_by_header(spark, small_tables).count() > 0
    assert len(captured_plans) == 3 and not any(
        "raw_record" in plan for plan in captured_plans
    )
