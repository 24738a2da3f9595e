import gzip
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    ORDERS_CSV,
    frame,
    collect_sorted_rows,
    write_csv,
    write_parquet,
)
from tillroll.errors import DataQualityError
from tillroll.session import session_settings
from tillroll.sources.csv_files import read_csv, read_csv_records
from tillroll.sources.lookups import DEFAULT_COUNTRY_TIERS, read_country_tiers
from tillroll.sources.order_records import read_records
from tillroll.sources.tables import LINE_TYPES, conform_lines, read_parquet


def enumerate_records(file_name, records):
    return [(file_name, *record) for record in enumerate(records)]


@pytest.mark.usefixtures("as_if_large")
def test_records_round_trip_across_file_splits(spark, tmp_path):
    rng = random.Random(1)

    def make_random_field():
        value = "".join(rng.choices('a£ ,"\n\\', k=rng.randrange(4)))
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search('[,"\n]', value)
            else value
        )

    records_by_file = {
        name: [f"{make_random_field()},{make_random_field()}" for _ in range(400)]
        for name in ("a.csv", "week 1+2 50%.csv")
    }
    for name, records in records_by_file.items():
        write_csv(tmp_path / name, "".join(f"{record}\n" for record in records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_sorted_rows(read_csv_records(spark, str(tmp_path)))
    assert actual == [
        row
        for name, records in records_by_file.items()
        for row in enumerate_records(name, records)
    ]


def test_unbalanced_quotes_do_not_merge_records(spark, tmp_path):
    # Deliberately corrupted for the test.
    records = [
        "h",
        '1,"open',
        "2,x",
        '3,"a,b"',
        '4,7"',
        '5,7" tin',
        '6,"open',
        '7,"two\nlines"',
        '8,"open',
        "9",
    ]
    path = write_csv(tmp_path / "a.csv", "\n".join(records))
    assert collect_sorted_rows(read_csv_records(spark, path)) == enumerate_records(
        "a.csv", records
    )


def test_20000_lines_form_one_record_only_if_quote_is_closed(spark, tmp_path):
    embedded_lines = ["9,A1,Mug,1,12/1/2010 8:26,2.50,1,France"] * 20_000
    records = [
        "h",
        '1,A1,"' + "\n".join(embedded_lines) + '",1',
        "2,x",
        '3,"left open on purpose',
        *embedded_lines,
    ]
    content = "\n".join(records)
    write_csv(tmp_path / "a.csv", content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content.encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        actual = collect_sorted_rows(
            read_csv_records(spark, str(tmp_path), piece_bytes=1000)
        )
    assert actual == enumerate_records("a.csv", records) + enumerate_records(
        "b.csv.gz", records
    )


def test_records_are_independent_of_split_boundaries(spark, tmp_path):
    # Deliberately corrupted for the test: lines that open a quoted field, close one, do both or neither, in any order.
    lines = [
        '"',
        '"',
        '",a,"',
        'a,"b',
        'b",a',
        "plain",
        "",
        'a,"",b',
        '"a","b"',
        '7" tin',
    ]
    for seed in range(4):
        write_csv(
            tmp_path / f"{seed}.csv",
            "\n".join(random.Random(seed).choices(lines[: 4 + 2 * seed], k=150)),
        )
    expected = collect_sorted_rows(read_csv_records(spark, str(tmp_path)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, small_split_conf):
        assert (
            collect_sorted_rows(read_csv_records(spark, str(tmp_path), piece_bytes=1))
            == expected
        )
    assert sum(text.count("\n") + 1 for *_, text in expected) == sum(
        len(file.read_bytes().splitlines()) for file in tmp_path.iterdir()
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_records_crossing_split_boundaries_are_shuffled(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", "h\n" + '1,"two\nlines"\n2,one line\n' * 5000)
    num_splits = 2 * spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(125_000 // num_splits)}
    ):
        records_df = read_csv_records(spark, path)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(records_df.collect()) == 10_001
    stack = [records_df._jdf.queryExecution().executedPlan()]
    shuffled_count = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
    assert 0 < shuffled_count <= 2 * num_splits


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'h\r\n1,"a\r\nb"\r\n2,\xa3\r\n'))
    assert collect_sorted_rows(read_records(spark, str(tmp_path))) == enumerate_records(
        "a.csv.gz", ["h", '1,"a\r\nb"', "2,£"]
    )


def test_parquet_archive_yields_same_records_as_csv(spark, tmp_path):
    records = [
        text.replace("Blue Jug", '"Blue\nJug"') for text in ORDERS_CSV.splitlines()
    ]
    archive_rows = [
        ("a.csv", i, text.encode("iso-8859-1")) for i, text in enumerate(records)
    ]
    write_parquet(tmp_path / "archive" / "part", "order_csv", archive_rows)
    csv_df = read_records(spark, write_csv(tmp_path / "a.csv", "\n".join(records)))
    assert collect_sorted_rows(
        read_records(spark, str(tmp_path / "archive"))
    ) == collect_sorted_rows(csv_df)


def test_read_csv_infers_schema(spark, tmp_path):
    df = read_csv(spark, write_csv(tmp_path / "a.csv", 'n,name\n1,"7"" Tin, £"\n'))
    assert (df.dtypes, collect_sorted_rows(df)) == (
        [("n", "int"), ("name", "string")],
        [(1, '7" Tin, £')],
    )


def test_country_tiers_load_from_csv_parquet_or_defaults(spark, tmp_path):
    rows = [("Korea, Republic of", "Growth", "NA"), ("Türkiye", "Trial", "Continent")]
    text = (
        'Country,Tier,Region\n"Korea, Republic of",Growth,NA\nTürkiye,Trial,Continent'
    )
    (tmp_path / "tiers.csv").write_text(text, encoding="utf-8")
    assert (
        collect_sorted_rows(read_country_tiers(spark, str(tmp_path / "tiers.csv")))
        == rows
    )
    assert (
        collect_sorted_rows(
            read_country_tiers(
                spark, write_parquet(tmp_path / "tiers", "country_tiers", rows)
            )
        )
        == rows
    )
    assert collect_sorted_rows(
        read_country_tiers(spark), "country", "tier", "world_region"
    ) == sorted(DEFAULT_COUNTRY_TIERS)


@pytest.mark.parametrize("read", [read_parquet, read_records, read_country_tiers])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nothing"):
        read(spark, str(tmp_path / "nothing*"))


def test_read_parquet_rejects_partially_written_folder(spark, tmp_path):
    write_parquet(tmp_path / "part-0", "n int", [(1,)])
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="No complete input"):
        read_parquet(spark, str(tmp_path))


EXTERNAL_SCHEMA = (
    "StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double,"
    " CustomerId double, Country string"
)


def test_conform_lines_normalizes_external_schema(spark):
    rows = [
        ("A", "MUG", 1, "12/1/2010 8:26", 2.55, 17850.0, "France"),
        ("B", "JUG", 2, "2010-12-01T08:26:00", float("nan"), float("nan"), None),
    ]
    conformed_df = conform_lines(frame(spark, EXTERNAL_SCHEMA, rows))
    assert conformed_df.dtypes == list(LINE_TYPES.items())[1:]
    invoice_date = datetime(2010, 12, 1, 8, 26)
    assert collect_sorted_rows(conformed_df) == [
        ("A", "MUG", 1, invoice_date, Decimal("2.55"), 17850, "France"),
        ("B", "JUG", 2, invoice_date, None, None, None),
    ]


def test_conform_lines_rejects_uncastable_values_and_missing_columns(spark):
    lines_df = frame(
        spark, EXTERNAL_SCHEMA, [("A", "MUG", 1, "soon", 2.55, 1.0, "France")]
    )
    with pytest.raises(
        PySparkException, match="invoice_date is not a timestamp_ntz: soon"
    ):
        conform_lines(lines_df).collect()
    with pytest.raises(DataQualityError, match="missing columns quantity, country"):
        conform_lines(lines_df.drop("Quantity", "Country"))
