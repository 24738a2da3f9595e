import json
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import frame, make_order_line, collect_sorted_rows, write_parquet
from tillroll.errors import ConcurrentWriteError, DataQualityError
from tillroll.plans import loads
from tillroll.sinks.documents import DocumentCollection, DocumentCounts
from tillroll.sinks.keyed import MergeOnReadTable, read_current_snapshot
from tillroll.sinks.versioned import VersionedTable
from tillroll.sinks.warehouse import Warehouse

LOAD_DATE_SCHEMA = "load_date date, n int"


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('stopped'), id) AS id"
    )


def test_versioned_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read_if_present() is None
    table.replace(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 1 AS next"), step=2)
    reopened = VersionedTable(spark, str(tmp_path))
    assert (collect_sorted_rows(reopened.read(), "next"), reopened.notes) == (
        [(1,), (2,)],
        {"step": 2},
    )
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path, failing):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.stage(spark.range(5))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing)
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_superseded_folders_exclude_those_referenced_by_retained_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    df = spark.range(1)
    first, second, third, uncommitted = (table.stage(df) for _ in range(4))
    for folders in ([first], [second], [second, f"{third}/load=2024-02-01"]):
        table.commit(folders, df.schema)
    assert table.superseded_folders(keep=3) == [table.location(uncommitted)]
    assert table.superseded_folders(keep=1) == sorted(
        map(table.location, [first, uncommitted])
    )


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    stale_writer = VersionedTable(spark, str(tmp_path))
    writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(2))


def test_merge_on_read_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path
):
    table, expected = MergeOnReadTable(spark, str(tmp_path), ["key"], max_folders=2), {}
    batches = [
        (["a", "b", None], []),
        (["a"], ["b"]),
        ([None], [None]),
        (["b"], ["a"]),
        ([], []),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        updates_df = frame(
            spark, "key string, value int", [(key, batch_id) for key in upserted_keys]
        )
        table.upsert(
            updates_df,
            batch_id,
            frame(spark, "key string", [(key,) for key in deleted_keys]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        assert sorted(
            collect_sorted_rows(read_current_snapshot(spark, str(tmp_path))), key=str
        ) == sorted(expected.items(), key=str)
        assert len(table.version.folders) <= 2


def test_warehouse_table_reflects_latest_successful_write(spark, failing):
    warehouse = Warehouse.temporary(spark)
    query = f"SELECT * FROM {warehouse.database}.numbers"
    warehouse.publish("numbers", spark.range(1))
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.publish("numbers", failing)
    assert collect_sorted_rows(spark.sql(query)) == [(0,), (1,)]
    warehouse.publish("numbers", spark.range(1).selectExpr("'one' AS word"))
    assert collect_sorted_rows(spark.sql(query), "word") == [("one",)]


def test_warehouse_recovers_tables_from_storage(spark, tmp_path):
    path = str(tmp_path / "the shop's warehouse")
    Warehouse(spark, path, "before_restart").publish("numbers", spark.range(1))
    reopened = Warehouse(spark, path, "after_restart")
    assert collect_sorted_rows(reopened.table("numbers")) == [(0,)]
    assert collect_sorted_rows(reopened.publish("numbers", spark.range(1, 2))) == [(1,)]
    with pytest.raises(FileNotFoundError):
        reopened.table("letters")


def test_warehouse_does_not_overwrite_tables_it_does_not_own(spark):
    warehouse = Warehouse.temporary(spark)
    spark.range(3).write.saveAsTable(
        f"{warehouse.database}.numbers", path=f"{warehouse.path}/elsewhere"
    )
    with pytest.raises(ValueError, match="another application"):
        warehouse.publish("numbers", spark.range(1))
    assert spark.table(f"{warehouse.database}.numbers").count() == 3


def test_load_reads_all_files_warns_at_ten_rows_and_fails_when_empty(
    spark, tmp_path, caplog
):
    warehouse = Warehouse.temporary(spark)
    write_parquet(tmp_path / "load" / "a", "n int", [(1,)] * 10)
    assert loads.load_table(warehouse, str(tmp_path / "load"), "numbers") == 10
    write_parquet(tmp_path / "load" / "b", "n int", [(2,)])
    assert loads.load_table(warehouse, str(tmp_path / "load" / "*"), "numbers") == 11
    assert [
        record.args[1] for record in caplog.records if record.levelname == "WARNING"
    ] == [10]
    with pytest.raises(DataQualityError):
        loads.load_table(
            warehouse, write_parquet(tmp_path / "empty", "n int", []), "numbers"
        )
    assert warehouse.table("numbers").count() == 11


def test_multi_table_load_publishes_nothing_if_one_source_fails_validation(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(spark)
    sources = {"products": [(1,)], "customers": []}
    sources = {
        name: write_parquet(tmp_path / name, "n int", rows)
        for name, rows in sources.items()
    }
    with pytest.raises(DataQualityError, match="customers: no rows"):
        loads.load_tables(warehouse, sources)
    assert warehouse.versions("products").read_if_present() is None


def test_load_by_date_keeps_latest_load_and_is_idempotent(spark, tmp_path):
    rows = [
        ("2024-03-01", 2),
        ("2024-02-01", 1),
        ("2024-03-01", 2),
        ("2024-03-01", None),
    ]
    warehouse = Warehouse.temporary(spark)
    source_path = write_parquet(tmp_path / "all", LOAD_DATE_SCHEMA, rows)
    for existing_count in (0, 3):
        _, replaced_counts = loads.load_table_by_date(warehouse, source_path, "numbers")
        assert replaced_counts == {
            date(2024, 2, 1): existing_count,
            date(2024, 3, 1): 1,
        }
        assert collect_sorted_rows(warehouse.table("numbers")) == [
            (date(2024, 3, 1), n) for n in (2, 2, None)
        ]


def test_documents_round_trip_edge_case_values(spark, tmp_path):
    edge_case_row = make_order_line(
        description='7" \\ 木\n\N{LINE SEPARATOR}\0',
        unit_price="99999999999999.9999",
        invoice_date="2024-03-10 02:30:00.000001",
        invoice_no="",
        country=None,
    )
    df = frame(spark, "order_lines", [edge_case_row] * 2)
    collection = DocumentCollection(spark, str(tmp_path))
    collection.append(df, lit("day"))
    assert collect_sorted_rows(collection.read(df.schema)) == collect_sorted_rows(df)
    documents = [
        text
        for file in tmp_path.glob("*/part-*")
        for text in file.read_bytes().splitlines()
    ]
    assert [list(json.loads(document)) for document in documents] == [df.columns] * 2


@pytest.mark.parametrize(
    "target", [("json", {"compression": "gzip"}), ("csv", {"sep": ";"}), ("orc", {})]
)
def test_appended_rows_round_trip_in_each_format(spark, tmp_path, target):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('"\\;\n\r #木', repeat=length)
        ),
    ]
    rows = [
        make_order_line(
            invoice_no=text, country=text, invoice_date="2024-03-10 02:30:00.000001"
        )
        for text in texts
    ]
    source_path = write_parquet(tmp_path / "rows", "order_lines", rows)
    collection_path = str(tmp_path / "collection")
    assert loads.append_documents(
        spark, source_path, collection_path, None, *target
    ) == DocumentCounts(len(rows), len(rows))
    expected_df = spark.read.parquet(source_path)
    assert collect_sorted_rows(
        DocumentCollection(spark, collection_path, *target).read(expected_df.schema)
    ) == collect_sorted_rows(expected_df)


def test_append_is_idempotent_only_for_named_batches(spark, tmp_path):
    source_path = write_parquet(tmp_path / "rows", "n int", [(1,), (1,)])
    collection_path = str(tmp_path / "collection")
    counts = [
        loads.append_documents(spark, source_path, collection_path, batch)
        for batch in (None, None, "day", "day")
    ]
    assert counts == [DocumentCounts(2, total) for total in (2, 4, 6, 6)]
    with pytest.raises(ValueError, match="name"):
        loads.append_documents(spark, source_path, collection_path, "../elsewhere")


def test_incremental_load_does_not_rewrite_existing_documents(spark, tmp_path):
    rows = [("2024-02-01", 1), ("2024-03-01", 2), ("2024-03-01", 2)]
    collection_path = tmp_path / "collection"
    loads.append_documents(
        spark,
        write_parquet(tmp_path / "first", LOAD_DATE_SCHEMA, rows[:1]),
        str(collection_path),
        "stores",
    )
    original_contents = {
        file: file.read_bytes() for file in collection_path.glob("*/part-*")
    }
    counts = loads.append_documents(
        spark,
        write_parquet(tmp_path / "all", LOAD_DATE_SCHEMA, rows),
        str(collection_path),
        "stores",
    )
    assert counts.total == 3 and len(list(collection_path.iterdir())) == 2
    assert original_contents and all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_empty_and_failed_appends_add_no_documents(spark, tmp_path, failing):
    path = tmp_path / "collection"
    assert (
        loads.append_documents(
            spark, write_parquet(tmp_path / "rows", "n int", []), str(path)
        ).total
        == 0
    )
    assert not path.exists()
    collection = DocumentCollection(spark, str(path))
    with pytest.raises(PySparkException, match="stopped"):
        collection.append(failing, lit("day"))
    assert collection.read("id bigint").count() == 0
    assert collection.counts(
        collection.append(spark.range(4), lit("day"))
    ) == DocumentCounts(4, 4)
