"""Test reports against hand-calculated results on small inputs."""

from datetime import date, datetime

from tests.support import frame, make_order_line, collect_sorted_rows
from tillroll.analytics.channels import summarize_customer_channels
from tillroll.analytics.revenue import compute_revenue_bridge
from tillroll.functions.money import cast_decimals_to_double
from tillroll.quality.lines import delivery_timeliness
from tillroll.quality.profiles import table_summary


def test_store_spend_is_not_double_counted_when_customer_changes(spark):
    load_histories = {
        "moved": [("02", "Canada", "30"), ("03", "Switzerland", "30")],
        "null country": [
            ("02", "Spain", "50"),
            ("03", None, "50"),
            ("04", "Spain", "56"),
        ],
        "respelled": [("02", "France", "10"), ("03", "FRANCE ", "12")],
        "two accounts": [
            ("02", "Italy", "1"),
            ("03", "Italy", "4"),
            ("03", "Italy", "3"),
            ("03", "Malta", "5"),
        ],
        "vanished": [("02", "Peru", "7")],
    }
    rows = [
        (f"2024-{month}-01", customer_id, country, spend, 1, f"2024-{month}-01")
        for customer_id, history in enumerate(load_histories.values())
        for month, country, spend in history
    ]
    web = [
        make_order_line(customer_id=0, quantity=2),
        make_order_line(customer_id=0, quantity=-1),
    ]
    marketplace = [make_order_line(customer_id=9)]
    channel_dfs = (
        frame(spark, "order_lines", channel_rows)
        for channel_rows in (web, marketplace, marketplace * 2)
    )
    assert collect_sorted_rows(
        cast_decimals_to_double(
            summarize_customer_channels(
                *channel_dfs, frame(spark, "customer_loads", rows)
            )
        )
    ) == [
        (0, 5, 0, 0, 30, 35, 2, datetime(2024, 5, 1, 10)),
        (1, 0, 0, 0, 56, 56, 1, datetime(2024, 4, 1)),
        (2, 0, 0, 0, 12, 12, 1, datetime(2024, 3, 1)),
        (3, 0, 0, 0, 9, 9, 1, datetime(2024, 3, 1)),
        (4, 0, 0, 0, 7, 7, 1, datetime(2024, 2, 1)),
        (9, 0, 2.5, 5, 0, 7.5, 2, datetime(2024, 5, 1, 10)),
    ]


def test_revenue_bridge_decomposes_change_into_effects(spark):
    # A sells 5 more units at the old price of 2.00, and all 15 for 1.00 more. B is discontinued and C is new.
    sales = [
        ("A", "04", 10, "2"),
        ("B", "04", 1, "7"),
        ("A", "05", 15, "3"),
        ("C", "05", 2, "4"),
    ]
    rows = [
        make_order_line(
            stock_code=code,
            invoice_date=f"2024-{month}-09",
            quantity=qty,
            unit_price=price,
        )
        for code, month, qty, price in sales
    ]
    bridge_df = compute_revenue_bridge(frame(spark, "order_lines", rows))
    assert collect_sorted_rows(cast_decimals_to_double(bridge_df)) == [
        (date(2024, 5, 1), 27, 10, 15, 8, -7, 53)
    ]


def test_delivery_timeliness_flags_missing_and_stale_days(spark):
    rows = [
        make_order_line(),
        make_order_line(source_file="b.csv", invoice_date=None),
        make_order_line(landed_at="2024-05-04 00:00"),
    ]
    assert collect_sorted_rows(
        delivery_timeliness(frame(spark, "order_lines", rows))
    ) == [
        (date(2024, 5, 2), 2, 2, 1, "ok"),
        (date(2024, 5, 3), 0, 0, 0, "missing"),
        (date(2024, 5, 4), 1, 1, 0, "stale"),
    ]


def test_table_summary_profiles_populated_and_empty_tables(spark):
    pairs_df = frame(spark, "n int, name string", [(1, ""), (1, None), (None, None)])
    summary_df = table_summary(
        {"pairs": pairs_df, "none": frame(spark, "day date", [])}
    )
    assert collect_sorted_rows(summary_df) == [
        ("none", 0, 0, 1, "day"),
        ("pairs", 3, 2, 2, "n,name"),
    ]
