"""Tests for file summaries and compaction. Some input files are intentionally corrupt."""

import gzip
import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    ORDERS_CSV,
    make_order_line,
    collect_sorted_rows,
    write_csv,
    write_parquet,
)
from tillroll.errors import DataQualityError
from tillroll.plans import compaction
from tillroll.quality.files import summarize_csv_files, summarize_parquet_files
from tillroll.sinks.keyed import read_current_snapshot


def test_csv_summary_has_one_row_per_file(spark, tmp_path):
    header, first_row, second_row, *_ = ORDERS_CSV.splitlines(keepends=True)
    write_csv(tmp_path / "d1" / "orders.csv", header + first_row + '1,"two\nlines"\n')
    write_csv(
        tmp_path / "d2" / "orders.csv", header + first_row + second_row + second_row
    )
    write_csv(tmp_path / "header.csv", header)
    write_csv(tmp_path / "narrow.csv", "Quantity,InvoiceDate\n1,2\n")
    write_csv(tmp_path / "no bytes.csv", "")
    (tmp_path / "not zipped.csv.gz").write_bytes(b"plain text")
    (tmp_path / "short.csv.gz").write_bytes(
        gzip.compress(random.Random(0).randbytes(900_000))[:-99]
    )
    required_columns = "CustomerID,InvoiceDate,Quantity,UnitPrice"
    expected = [
        ("d1/orders.csv", 2, 8, "", "ok"),
        ("d2/orders.csv", 3, 8, "", "ok"),
        ("header.csv", 0, 8, "", "empty"),
        ("narrow.csv", 1, 2, "CustomerID,UnitPrice", "missing_columns"),
        ("no bytes.csv", 0, 0, required_columns, "empty"),
        ("not zipped.csv.gz", 0, 0, required_columns, "unreadable"),
        ("short.csv.gz", 0, 0, required_columns, "unreadable"),
    ]
    assert collect_sorted_rows(summarize_csv_files(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(summarize_csv_files(spark, f"{tmp_path}/d*/orders.csv"))
        == expected[:2]
    )


@pytest.fixture
def landing(tmp_path):
    for batch_id in range(5):
        rows = [
            make_order_line(customer_id=7 * batch_id % 5),
            make_order_line(customer_id=9 - batch_id),
            make_order_line(invoice_date=None),
        ]
        write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", "order_lines", rows)
    write_parquet(tmp_path / "landing" / "late" / "0.parquet", "order_lines", [])
    (tmp_path / "landing" / "short.parquet").write_bytes(
        (tmp_path / "landing" / "0.parquet").read_bytes()[:-9]
    )
    return str(tmp_path / "landing")


EXPECTED_FILE_SUMMARIES = [
    *((f"{batch_id}.parquet", 3, "ok") for batch_id in range(5)),
    ("late/0.parquet", 0, "empty"),
    ("short.parquet", 0, "unreadable"),
]


def test_parquet_summary_has_one_row_per_file(spark, landing):
    assert (
        collect_sorted_rows(summarize_parquet_files(spark, landing))
        == EXPECTED_FILE_SUMMARIES
    )


def test_compaction_writes_sorted_files_and_aborts_on_row_count_mismatch(
    spark, landing, tmp_path, monkeypatch
):
    output_dir = tmp_path / "table"
    assert (
        collect_sorted_rows(compaction.compact_files(spark, landing, str(output_dir)))
        == EXPECTED_FILE_SUMMARIES
    )
    (partition_file,) = output_dir.glob("data/*/sale_month=2024-05-01/part-*")
    assert pq.ParquetFile(partition_file).read()["customer_id"].to_pylist() == list(
        range(10)
    )
    original_count_rows = compaction.count_rows_per_file
    monkeypatch.setattr(
        compaction,
        "count_rows_per_file",
        lambda *args: original_count_rows(*args).replace(3, 4),
    )
    with pytest.raises(DataQualityError, match="4 rows landed, but 3 were stored"):
        compaction.compact_files(spark, f"{landing}/0.parquet", str(output_dir))
    assert read_current_snapshot(spark, str(output_dir)).count() == 15
