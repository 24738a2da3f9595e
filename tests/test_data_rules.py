import pytest
from pyspark.sql.functions import expr, lit

from tests.support import frame, make_order_line, collect_sorted_rows
from tillroll.errors import DataQualityError
from tillroll.functions.money import line_total
from tillroll.operators import gates, rules
from tillroll.plans.model_tests import assert_models_pass, run_model_tests
from tillroll.quality.lines import gate_report

PRODUCTS_SCHEMA = "country string, total_revenue decimal(18,4), product_rank int"
CUSTOMERS_SCHEMA = (
    "customer_id bigint, country string, monetary decimal(18,4), frequency bigint"
)


def test_boundary_values_pass_all_model_tests(spark):
    products_df = frame(
        spark, PRODUCTS_SCHEMA, [("UK", "0", 1), ("É" * 50, "1000000", 5)]
    )
    assert_models_pass(
        products_df,
        frame(
            spark, CUSTOMERS_SCHEMA, [(1, "", "0", 1), (2, "UK", "10000000", 10_000)]
        ),
    )


def test_invalid_values_fail_all_model_tests(spark):
    products_df = frame(
        spark,
        PRODUCTS_SCHEMA,
        [("U", "-0.01", 0), ("É" * 51, "1000000.01", 6), (None,) * 3],
    )
    customers_df = frame(
        spark,
        CUSTOMERS_SCHEMA,
        [(1, "UK", "-0.01", 0), (1, "UK", "10000000.01", 10_001), *[(None,) * 4] * 2],
    )
    results_df = run_model_tests(products_df, customers_df)
    assert collect_sorted_rows(
        results_df.filter("NOT passed"),
        "model_name",
        "column_name",
        "test_name",
        "failures",
    ) == [
        ("customers", "country", "not_null", 2),
        ("customers", "customer_id", "not_null", 2),
        ("customers", "customer_id", "unique", 1),
        ("customers", "frequency", "between", 2),
        ("customers", "frequency", "not_null", 2),
        ("customers", "monetary", "between", 2),
        ("customers", "monetary", "not_null", 2),
        ("products", "country", "length", 2),
        ("products", "country", "not_null", 1),
        ("products", "product_rank", "at_most_5", 1),
        ("products", "product_rank", "between", 2),
        ("products", "product_rank", "not_null", 1),
        ("products", "total_revenue", "between", 2),
        ("products", "total_revenue", "not_negative", 1),
        ("products", "total_revenue", "not_null", 1),
    ]
    with pytest.raises(
        DataQualityError,
        match=r"customers.customer_id unique \(1\).*products.country length",
    ):
        assert_models_pass(products_df, customers_df)


def test_find_violations_returns_failing_rows_or_duplicate_values(spark):
    numbers_df = frame(spark, "n int", [(1,), (1,), (9,), (None,), (None,)])
    assert collect_sorted_rows(
        rules.find_violations(numbers_df, rules.between("n", 1, 5))
    ) == [(9,)]
    assert collect_sorted_rows(
        rules.find_violations(numbers_df, rules.unique("n"))
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("rows", "message", "verdict"),
    [
        ([], "no rows", "empty"),
        (
            [make_order_line(quantity=0, unit_price="0")],
            "1 quantities are not positive",
            "bad_quantity",
        ),
        (
            [make_order_line(), make_order_line(unit_price="-1")],
            "1 prices are not positive",
            "bad_price",
        ),
    ],
)
def test_line_gate_error_matches_reported_verdict(spark, rows, message, verdict):
    lines_df = frame(spark, "order_lines", rows)
    counts = (
        lines_df.withColumn("total_price", line_total())
        .agg(*gates.line_gate_counts(lit(True)))
        .first()
    )
    with pytest.raises(DataQualityError, match=message):
        gates.enforce_line_gate(counts, "raw")
    assert gate_report(lines_df).filter("stage = 'raw'").first().verdict == verdict


def test_line_gate_warns_only_below_expected_row_count(spark):
    lines_df = frame(spark, "order_lines", [make_order_line()]).withColumn(
        "copy", expr("explode(sequence(1, 100000))")
    )
    assert collect_sorted_rows(gate_report(lines_df), "verdict") == [("ok",)] * 3
    assert (
        collect_sorted_rows(gate_report(lines_df.filter("copy > 1")), "verdict")
        == [("warning",)] * 3
    )


def test_line_gate_error_lists_missing_columns(spark):
    with pytest.raises(
        DataQualityError, match="missing columns customer_id, unit_price"
    ):
        gate_report(
            frame(spark, "order_lines", [make_order_line()]).drop(
                "customer_id", "unit_price"
            )
        )
