import threading
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    ORDERS_CSV,
    make_order_line,
    collect_sorted_rows,
    write_csv,
    write_parquet,
)
from tillroll.errors import DataQualityError
from tillroll.plans import ingest, transform
from tillroll.session import session_settings
from tillroll.sources.nanoseconds import NANOSECONDS_AS_INTEGERS

HEADER = ORDERS_CSV.splitlines(keepends=True)[0]


@pytest.fixture
def outputs(tmp_path):
    return str(tmp_path / "first"), str(tmp_path / "second")


@pytest.mark.parametrize(
    ("job", "kept"), [(ingest.ingest_basic, 8), (ingest.ingest_strict, 6)]
)
def test_ingestion_overwrites_output_and_reconciles_record_counts(
    spark, tmp_path, outputs, job, kept
):
    write_parquet(
        f"{outputs[0]}/old.parquet", "other string", [("from an earlier run",)]
    )
    result = job(spark, write_csv(tmp_path / "orders.csv"), *outputs)
    assert (result.records, result.rejected, result.kept) == (12, 1, kept)
    output_table = pq.read_table(outputs[0])
    assert (output_table.num_rows, output_table.schema.field("invoice_date").type) == (
        kept,
        pa.timestamp("us"),
    )
    assert '7" Tin, £ Logo' in output_table["description"].to_pylist()
    assert collect_sorted_rows(spark.read.parquet(outputs[1])) == [
        ("orders.csv", 12, "quantity", ORDERS_CSV.splitlines()[12])
    ]


def test_failed_quality_check_preserves_previous_output_and_writes_rejects(
    spark, tmp_path, outputs
):
    write_parquet(
        f"{outputs[0]}/old.parquet", "other string", [("from an earlier run",)]
    )
    with pytest.raises(DataQualityError, match="no rows"):
        ingest.ingest_strict(
            spark, write_csv(tmp_path / "orders.csv", HEADER + "1;A;MUG\n"), *outputs
        )
    assert collect_sorted_rows(spark.read.parquet(outputs[0])) == [
        ("from an earlier run",)
    ]
    assert collect_sorted_rows(spark.read.parquet(outputs[1]), "reason") == [
        ("fields",)
    ]


@pytest.mark.parametrize(
    "job", [ingest.ingest_basic, ingest.ingest_strict, ingest.ingest_by_header]
)
def test_invalid_header_warns_or_fails_as_configured(
    spark, tmp_path, outputs, caplog, job
):
    write_csv(tmp_path / "raw" / "orders.csv")
    write_csv(
        tmp_path / "raw" / "stores.csv", ORDERS_CSV.replace("CustomerID", "StoreID")
    )
    with pytest.raises(
        DataQualityError, match="bad header: 1. For example, stores.csv"
    ):
        job(spark, str(tmp_path / "raw"), *outputs, bad_headers="fail")
    assert not (tmp_path / "first").exists()
    assert (
        job(spark, str(tmp_path / "raw"), *outputs).kept and "stores.csv" in caplog.text
    )


def test_strict_ingestion_fails_if_no_file_has_a_required_column(
    spark, tmp_path, outputs
):
    source = write_csv(
        tmp_path / "stores.csv", ORDERS_CSV.replace("CustomerID", "StoreID")
    )
    with pytest.raises(DataQualityError, match="missing columns CustomerID"):
        ingest.ingest_strict(spark, source, *outputs)
    assert not (tmp_path / "first").exists()


def test_ingest_by_header_maps_columns_by_name_and_preserves_extra_columns(
    spark, tmp_path, outputs
):
    write_csv(
        tmp_path / "raw" / "a.csv",
        "Gift,CustomerID,Quantity,InvoiceDate,Quantity\nyes,7,2,NA,x\nno,7,x,NA,2\n",
    )
    write_csv(tmp_path / "raw" / "b.csv", "Quantity\n1\n")
    (row,) = ingest.ingest_by_header(
        spark, str(tmp_path / "raw"), *outputs
    ).lines.collect()
    assert (row.customer_id, row.quantity, row.country) == (7, 2, None)
    assert row.other_columns == [("Gift", "yes"), ("Quantity", "x")]
    assert collect_sorted_rows(spark.read.parquet(f"{outputs[1]}/records")) == [
        ("a.csv", 2, "quantity", "no,7,x,NA,2")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{outputs[1]}/files")) == [
        ("b.csv", 1, "CustomerID,InvoiceDate")
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_ingest_by_header_handles_schema_drift_and_malformed_files(
    spark, tmp_path, outputs, settings
):
    # Synthetic data with intentionally malformed headers and records.
    duplicate_record = 'NA,NA,2,7,"a,""b""",x'
    files = {
        "odd.csv": [
            ',InvoiceDate,"Quantity",CustomerID,Note,Note',
            duplicate_record,
            duplicate_record,
            "",
            ",NA,2,7,a",
            ',NA,2,7,a",b',
        ],
        "guests.csv": [
            "Country,CustomerID,Quantity,InvoiceDate",
            "Peru,NULL,1,",
            ",8,1,",
            "Peru,8,1,,",
        ],
        "empty.csv": ["CustomerID,Quantity,InvoiceDate"],
        "quoted.csv": ['CustomerID,Quantity,InvoiceDate,"', "7,1,NA,x"],
    }
    records = [
        (name, record_no, line.encode())
        for name, csv_lines in files.items()
        for record_no, line in enumerate(csv_lines)
    ]
    records += [("headless.csv", 1, b"7,1,NA"), ("guests.csv", 4, None)]
    with session_settings(spark, settings):
        result = ingest.ingest_by_header(
            spark,
            write_parquet(tmp_path / "raw.parquet", "order_csv", records),
            *outputs,
        )
    extra_columns = [("", "NA"), ("Note", 'a,"b"'), ("Note", "x")]
    assert (result.records, result.rejected, result.kept) == (9, 5, 3)
    assert collect_sorted_rows(
        result.lines,
        "file_name",
        "record_no",
        "customer_id",
        "quantity",
        "country",
        "other_columns",
    ) == [
        ("guests.csv", 2, 8, 1, None, []),
        ("odd.csv", 1, 7, 2, None, extra_columns),
        ("odd.csv", 2, 7, 2, None, extra_columns),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{outputs[1]}/records"), "reason")
        == [("fields",)] * 5
    )
    assert collect_sorted_rows(spark.read.parquet(f"{outputs[1]}/files")) == [
        (name, 1, "CustomerID,Quantity,InvoiceDate")
        for name in ("headless.csv", "quoted.csv")
    ]


def test_strict_ingestion_warns_about_nulls(spark, tmp_path, outputs, caplog):
    ingest.ingest_strict(
        spark,
        write_csv(tmp_path / "orders.csv", HEADER + "1,A,MUG,1,NA,2.5,1,USA\n"),
        *outputs,
    )
    assert "null values {'invoice_date': 1}" in caplog.text


@pytest.mark.parametrize("output", ["raw", "raw/orders.csv", "raw/../raw/"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    source = write_csv(tmp_path / "raw" / "orders.csv")
    with pytest.raises(ValueError, match="overlap"):
        ingest.quarantine_rejects(spark, source, f"{tmp_path}/{output}")
    assert (tmp_path / "raw" / "orders.csv").exists()


def test_repairs_nanosecond_timestamps_detected_by_type_or_suffix(
    spark, tmp_path, outputs
):
    epoch_nanos = [-1, 1999, None]
    source = tmp_path / "archive.parquet"
    pq.write_table(
        pa.table(
            {
                "sold": pa.array(epoch_nanos, pa.timestamp("ns")),
                "seen_ns": epoch_nanos,
                "n": epoch_nanos,
            }
        ),
        source,
    )
    original_bytes = source.read_bytes()
    repaired = ingest.repair_timestamps(spark, str(source), outputs[0])
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1, microsecond=1),
        None,
    ]
    assert (repaired.columns, collect_sorted_rows(repaired)) == (
        ["sold", "seen", "n"],
        list(zip(timestamps, timestamps, epoch_nanos)),
    )
    assert source.read_bytes() == original_bytes
    assert [spark.conf.get(name) for name in NANOSECONDS_AS_INTEGERS] == ["false"]


def test_top_products_waits_for_input_until_timeout(spark, tmp_path, outputs):
    staging_path = tmp_path / "draft"
    source = tmp_path / "lines"
    write_parquet(staging_path, "order_lines", [make_order_line()])
    with pytest.raises(FileNotFoundError):
        transform.store_top_products(spark, str(source), outputs[0], wait_seconds=0.1)
    threading.Timer(0.5, staging_path.rename, [source]).start()
    assert transform.store_top_products(spark, str(source), outputs[0]).count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_customer_metrics_are_written_in_descending_spend_order(spark, tmp_path):
    rows = [
        make_order_line(customer_id=i, quantity=i * 37 % 101) for i in range(1, 100)
    ]
    source = write_parquet(tmp_path / "lines", "order_lines", rows)
    transform.store_customer_metrics(spark, source, str(tmp_path / "metrics"))
    files = sorted((tmp_path / "metrics").glob("part-*"))
    amounts = [
        value for file in files for value in pq.read_table(file)["monetary"].to_pylist()
    ]
    assert (
        len(files) > 1
        and len(amounts) == 99
        and amounts == sorted(amounts, reverse=True)
    )


def test_strict_transform_writes_both_outputs_and_warns_on_low_row_counts(
    spark, tmp_path, outputs, caplog
):
    source = write_parquet(
        tmp_path / "lines",
        "order_lines",
        [make_order_line(unit_price="1.005"), make_order_line(unit_price="0")],
    )
    products, customers = transform.transform_strict(spark, source, *outputs)
    assert [
        float(products.first().total_revenue),
        float(customers.first().monetary),
    ] == [1.01, 1.005]
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [
        ("sales", 1, 100_000),
        ("product ranking", 1, 10),
        ("customer metrics", 1, 100),
    ]


def test_strict_transform_writes_nothing_without_sales(spark, tmp_path, outputs):
    source = write_parquet(
        tmp_path / "lines", "order_lines", [make_order_line(quantity=-1)]
    )
    with pytest.raises(DataQualityError, match="sales: no rows"):
        transform.transform_strict(spark, source, *outputs)
    assert [path.name for path in tmp_path.iterdir()] == ["lines"]


def test_tiered_sales_support_partition_pruning_by_month(spark, tmp_path):
    rows = [
        make_order_line(),
        make_order_line(invoice_date="2024-06-30 23:59"),
        make_order_line(invoice_date=None),
    ]
    source = write_parquet(tmp_path / "lines", "order_lines", rows)
    output = tmp_path / "sales"
    sales = transform.store_tiered_sales(spark, source, str(output))
    assert len(list(output.glob("sale_month=*"))) == 3
    for file in output.glob("sale_month=2024-05-01/*"):
        file.write_bytes(b"unreadable on purpose")
    june_sales = sales.filter("sale_month = '2024-06-01'")
    assert collect_sorted_rows(june_sales, "sale_month", "customer_tier", "tier") == [
        (date(2024, 6, 1), "Low", "High")
    ]
