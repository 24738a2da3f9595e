from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, frame, collect_sorted_rows
from tillroll.errors import DataQualityError
from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.times import timestamp_ntz_literal
from tillroll.operators import scd2
from tillroll.operators.calendar import collect_load_dates
from tillroll.plans import history, loads
from tillroll.sinks.versioned import VersionedTable
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_table
from tillroll.specs import load_sql

SOURCE_SCHEMA = "id int, spend int, seen timestamp_ntz"


def make_timestamp(month, day):
    return datetime(2011, month, day)


def test_scd2_merge_opens_version_only_for_newer_timestamp(spark):
    first_batch = frame(
        spark,
        SOURCE_SCHEMA,
        [
            (1, 10, make_timestamp(1, 1)),
            (2, 15, make_timestamp(1, 2)),
            (3, 8, make_timestamp(1, 3)),
            (4, 15, make_timestamp(1, 4)),
        ],
    )
    second_batch = frame(
        spark,
        SOURCE_SCHEMA,
        [
            (1, 25, make_timestamp(2, 1)),
            (2, 99, make_timestamp(1, 2)),
            (4, 5, make_timestamp(1, 1)),
            (5, 7, make_timestamp(2, 2)),
            (6, 1, None),
        ],
    )
    merged = scd2.merge_by_timestamp(
        scd2.merge_by_timestamp(None, first_batch, "id", "seen"),
        second_batch,
        "id",
        "seen",
    )
    assert collect_sorted_rows(merged, "id", "spend", "valid_from", "valid_to") == [
        (1, 10, make_timestamp(1, 1), make_timestamp(2, 1)),
        (1, 25, make_timestamp(2, 1), None),
        (2, 15, make_timestamp(1, 2), None),
        (3, 8, make_timestamp(1, 3), None),
        (4, 15, make_timestamp(1, 4), None),
        (5, 7, make_timestamp(2, 2), None),
    ]
    assert collect_sorted_rows(
        scd2.merge_by_timestamp(merged, second_batch, "id", "seen")
    ) == collect_sorted_rows(merged)
    assert scd2.get_open_versions(merged).count() == 5
    assert collect_sorted_rows(
        scd2.get_versions_as_of(merged, timestamp_ntz_literal(make_timestamp(2, 1))),
        "id",
        "spend",
    ) == [(1, 25), (2, 15), (3, 8), (4, 15)]


def test_scd2_merge_rejects_duplicate_keys_and_preserves_history(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        scd2.merge_by_timestamp(
            None,
            frame(spark, SOURCE_SCHEMA, [(1, 10, make_timestamp(1, 5))]),
            "id",
            "seen",
        )
    )
    duplicates = frame(
        spark,
        SOURCE_SCHEMA,
        [(1, 20, make_timestamp(1, 1)), (1, 30, make_timestamp(1, 2))],
    )
    with pytest.raises(PySparkException, match="repeats 1"):
        table.replace(scd2.merge_by_timestamp(table.read(), duplicates, "id", "seen"))
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read(), "spend"
    ) == [(10,)]
    load_date = date(2011, 2, 1)
    with pytest.raises(PySparkException, match="repeats 1"):
        scd2.merge_by_values(
            None,
            duplicates.withColumn("load", lit(load_date)),
            "id",
            "load",
            [load_date],
        ).collect()


@pytest.mark.parametrize(
    ("name", "update"),
    [
        ("customer_snapshot", history.update_snapshot),
        ("customer_change_history", history.update_change_history),
        (
            "upsert_documents",
            lambda table, df: loads.upsert_customer_documents(df, table.path),
        ),
    ],
)
def test_incremental_loads_are_idempotent_and_match_sql(
    spark, tmp_path, awkward_tables, name, update
):
    all_loads = read_table(spark, awkward_tables, "customer_loads")
    load_dates = collect_load_dates(all_loads)
    for load_date in [*load_dates, load_dates[-1], load_dates[0]]:
        table = VersionedTable(spark, str(tmp_path))
        result = update(table, all_loads.filter(col("load_date") == load_date))
    assert table.version.number == len(load_dates)
    assert_matches_sql(
        cast_decimals_to_double(result), awkward_tables, load_sql("plans", name)
    )


def test_rejects_null_load_date(spark, tmp_path):
    df = frame(
        spark, "customer_loads", [(None, 1, "France", "1", 1, make_timestamp(1, 1))]
    )
    with pytest.raises(DataQualityError, match="load_date"):
        history.update_change_history(VersionedTable(spark, str(tmp_path)), df)


def create_monthly_loads(spark, *months, spend="10"):
    return frame(
        spark,
        "customer_loads",
        [
            (date(2011, m, 1), 1, "France", spend, m, make_timestamp(m, 1))
            for m in months
        ],
    )


@pytest.mark.parametrize(
    "update", [history.update_snapshot, history.update_change_history]
)
def test_rejects_late_or_modified_load_and_reports_its_date(spark, tmp_path, update):
    table = VersionedTable(spark, str(tmp_path))
    update(table, create_monthly_loads(spark, 5, 7))
    with pytest.raises(DataQualityError, match="Never applied.*: 2011-06-01"):
        update(table, create_monthly_loads(spark, 5, 6, 7, 8))
    with pytest.raises(DataQualityError, match="other rows: 2011-07-01"):
        update(table, create_monthly_loads(spark, 7, spend="11"))
    assert table.version.number == 1


def test_upsert_handles_out_of_order_loads(spark, tmp_path):
    for month in (7, 6):
        documents = loads.upsert_customer_documents(
            create_monthly_loads(spark, month), str(tmp_path)
        )
    assert collect_sorted_rows(
        documents, "frequency", "first_loaded", "last_loaded"
    ) == [(7, date(2011, 6, 1), date(2011, 7, 1))]


def test_snapshot_repair_adds_late_load_and_excludes_withdrawn_load(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    changes = ([date(2011, 6, 1)], [date(2011, 8, 1)])
    history.update_snapshot(table, create_monthly_loads(spark, 4, 5, 7, 8))
    with pytest.raises(DataQualityError, match="needs the loads of 2011-04-01"):
        history.repair_snapshot(
            table, create_monthly_loads(spark, 5, 6, 7, 8), *changes
        )
    for _ in range(2):
        audit_log = history.repair_snapshot(
            table, create_monthly_loads(spark, 4, 5, 6, 7, 8), *changes
        )
        change_kinds = dict(collect_sorted_rows(audit_log, "frequency", "change_kind"))
        assert change_kinds == {
            4: "kept",
            5: "changed",
            6: "added",
            7: "changed",
            8: "removed",
        }
        assert table.version.number == 2
    updated = history.update_snapshot(table, create_monthly_loads(spark, 8, 9))
    assert collect_sorted_rows(updated) == collect_sorted_rows(
        history.build_snapshot_versions(create_monthly_loads(spark, 4, 5, 6, 7, 9))
    )


@pytest.mark.parametrize(
    "update", [history.update_snapshot, history.update_change_history]
)
def test_merge_does_not_rewrite_closed_versions_and_keeps_table_readable_by_name(
    spark, update
):
    warehouse = Warehouse.temporary(spark)
    table = warehouse.versions("customers")
    files = set()
    for months, expected_rows_written in (([1], 1), ([2, 3, 4], 4), ([5], 2)):
        previous_files = files
        files = set(update(table, create_monthly_loads(spark, *months)).inputFiles())
        assert (
            spark.read.parquet(*files - previous_files).count() == expected_rows_written
        )
        assert collect_sorted_rows(warehouse.table("customers")) == collect_sorted_rows(
            table.read()
        )
    assert spark.read.parquet(*files & previous_files).count() == 3
