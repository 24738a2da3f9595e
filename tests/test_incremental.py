from datetime import date

import pytest
from pyspark.sql.functions import month

from tests.support import (
    assert_matches_sql,
    frame,
    make_order_line,
    collect_sorted_rows,
)
from tillroll.errors import DataQualityError
from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans import incremental
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.tables import read_table
from tillroll.specs import load_sql


def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, tmp_path, awkward_tables
):
    lines = read_table(spark, awkward_tables, "order_lines")
    for months in ([7, 8, 9, 10, 11, 12], [1, 2, 3], [3], [3, 4, 5, 6]):
        table = VersionedTable(spark, str(tmp_path))
        result = incremental.merge_customer_metrics(
            table, lines.filter(month("landed_at").isin(months))
        )
    assert table.version.number == 3
    assert_matches_sql(
        cast_decimals_to_double(result),
        awkward_tables,
        load_sql("plans", "incremental_rfm_merge"),
    )


def test_merge_accepts_partial_months_and_rejects_modified_day(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    rows = [make_order_line(landed_at=f"2024-03-{day}") for day in (10, 20)]
    for batch in (rows[:1], rows[1:], rows):
        merged = incremental.merge_customer_metrics(
            table, frame(spark, "order_lines", batch)
        )
    assert (collect_sorted_rows(merged, "frequency"), table.version.number) == (
        [(2,)],
        2,
    )
    with pytest.raises(DataQualityError, match="other rows: 2024-03-20"):
        incremental.merge_customer_metrics(
            table, frame(spark, "order_lines", rows[1:] * 2)
        )


def test_backfill_updates_only_requested_dates_and_affected_partitions(spark, tmp_path):
    days = ("2024-04-30", "2024-05-01", "2024-05-20")
    rows = [
        make_order_line(invoice_date=day, landed_at=landed_at)
        for day in days
        for landed_at in (day, "2024-07-01")
    ]
    lines = frame(spark, "order_lines", rows)
    output = str(tmp_path)
    assert (
        collect_sorted_rows(
            incremental.build_daily_revenue(lines, output), "line_count"
        )
        == [(1,)] * 3
    )
    april_files = sorted(tmp_path.glob("sale_month=2024-04-01/*"))
    for _ in range(2):
        daily_revenue = incremental.backfill_daily_revenue(
            lines, output, date(2024, 5, 2), date(2024, 5, 20)
        )
        assert collect_sorted_rows(
            daily_revenue, "sale_date", "line_count", "late_lines"
        ) == [
            (date(2024, 4, 30), 1, 0),
            (date(2024, 5, 1), 1, 0),
            (date(2024, 5, 20), 2, 1),
        ]
    assert (
        april_files and sorted(tmp_path.glob("sale_month=2024-04-01/*")) == april_files
    )


def test_backfill_fails_when_target_table_is_missing(spark, tmp_path):
    lines = frame(spark, "order_lines", [make_order_line()])
    day = date(2024, 5, 1)
    with pytest.raises(FileNotFoundError):
        incremental.backfill_daily_revenue(lines, str(tmp_path / "missing"), day, day)


def test_drop_redelivered_invoices_is_idempotent(spark, awkward_tables):
    deduplicated = incremental.drop_redelivered_invoices(
        read_table(spark, awkward_tables, "order_lines")
    )
    assert collect_sorted_rows(
        incremental.drop_redelivered_invoices(deduplicated)
    ) == collect_sorted_rows(deduplicated)
