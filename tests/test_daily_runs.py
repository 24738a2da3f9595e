from contextlib import contextmanager
from datetime import date

import pytest

from tests.support import ORDERS_CSV, frame, collect_sorted_rows, write_csv
from tillroll.errors import DataQualityError
from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans import daily, marts, staging, warehouse_build
from tillroll.plans.history import CUSTOMER_SNAPSHOT
from tillroll.sinks.documents import DocumentCounts
from tillroll.sinks.warehouse import Warehouse

MART_COLUMNS = ("country", "top_product", "total_revenue", "avg_customer_spend", "tier")


@contextmanager
def stopped_at(module, name, when=lambda *args: True):
    """Simulate a crash on calls to ``module.name`` that satisfy ``when``, and assert that the block is interrupted."""
    original = getattr(module, name)

    def inject_failure(*args):
        if when(*args):
            raise InterruptedError
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, name, inject_failure)
        yield


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.path, f"{warehouse.database}_again")


def test_document_run_resumes_and_appends_once_per_run_id(spark, tmp_path):
    paths = (
        write_csv(tmp_path / "orders.csv"),
        str(tmp_path / "runs"),
        str(tmp_path / "documents"),
    )
    with stopped_at(daily, "store_customer_metrics"):
        daily.run_to_documents(spark, *paths, "monday")
    assert not (tmp_path / "documents").exists()
    write_csv(
        tmp_path / "orders.csv", "".join(ORDERS_CSV.splitlines(keepends=True)[:2])
    )
    counts = [
        daily.run_to_documents(spark, *paths, run_id)
        for run_id in ("monday", "monday", "tuesday")
    ]
    assert counts == [DocumentCounts(8, 8), DocumentCounts(8, 8), DocumentCounts(1, 9)]


def test_mart_run_recovers_from_crash_and_invalid_input(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    paths = (write_csv(tmp_path / "orders.csv"), str(tmp_path / "runs"))
    with stopped_at(
        daily, "create_json", when=lambda _, marker, __: "base_models" in marker
    ):
        daily.run_to_marts(warehouse, *paths, "monday")
    warehouse = reopen_warehouse(warehouse)
    expected = [
        ("FRANCE", "BLUE JUG", 15.0, 15.0, "High"),
        ("GERMANY", "RED MUG", 10.0, None, "High"),
        ("SPAIN", "RED MUG", 15.0, 15.0, None),
        ("UNITED KINGDOM", "RED MUG", 5.0, 10.0, "Premium"),
        ("USA", '7" TIN, £ LOGO', 8.0, 8.0, "Premium"),
    ]
    assert (
        collect_sorted_rows(
            cast_decimals_to_double(daily.run_to_marts(warehouse, *paths, "monday")),
            *MART_COLUMNS,
        )
        == expected
    )
    assert collect_sorted_rows(warehouse.table(CUSTOMER_SNAPSHOT), "customer_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (
        collect_sorted_rows(warehouse.table(warehouse_build.TEST_RESULTS), "passed")
        == [(True,)] * 15
    )

    write_csv(tmp_path / "orders.csv", ORDERS_CSV.replace(",", ";"))
    with pytest.raises(DataQualityError):
        daily.run_to_marts(warehouse, *paths, "tuesday")
    assert (
        reopen_warehouse(warehouse).versions(daily.CUSTOMER_TABLE).version.number == 1
    )
    assert (
        collect_sorted_rows(
            cast_decimals_to_double(warehouse.table(marts.COUNTRY_TIER_ANALYSIS)),
            *MART_COLUMNS,
        )
        == expected
    )

    write_csv(
        tmp_path / "orders.csv",
        ORDERS_CSV + "1012,A1,Red Mug,8,12/9/2010 9:00,2.50,1,X\n",
    )
    exact_mart_df = daily.run_to_marts(warehouse, *paths, "wednesday", match="exact")
    assert exact_mart_df.count() == 6
    matched_df = exact_mart_df.filter("tier IS NOT NULL OR customer_count IS NOT NULL")
    assert collect_sorted_rows(matched_df, "country", "tier", "customer_count") == [
        ("USA", "Premium", 1),
        ("X", None, 1),
    ]
    assert collect_sorted_rows(
        warehouse.table(warehouse_build.TEST_RESULTS).filter("NOT passed"), "test_name"
    ) == [("length",)]
    assert collect_sorted_rows(
        warehouse.table(CUSTOMER_SNAPSHOT).filter("valid_to IS NOT NULL"), "customer_id"
    ) == [(1,)]


def test_batch_and_incremental_builds_retain_last_valid_marts(spark, tmp_path):
    days = [date(2024, month, 1) for month in (2, 3, 4, 5)]
    ranks = {days[0]: [6], days[1]: [1, 1, 2], days[3]: [None]}
    products = [
        (day, "France", "A", f"mug {day}", "Low", "10", 1, rank)
        for day in ranks
        for rank in ranks[day]
    ]
    customers = [
        (day, 1, "france", "10", 0 if day == days[2] else 1, day.isoformat())
        for day in days
    ]
    source_dfs = frame(spark, "product_loads", products), frame(
        spark, "customer_loads", customers
    )
    lookup_path = write_csv(
        tmp_path / "tiers.csv", "Country,Tier,Region\nFrance,Steady,Continent\n"
    )

    batch_warehouse = Warehouse.temporary(spark)
    incremental_warehouse = Warehouse.temporary(spark)
    log_df = warehouse_build.build_warehouse(batch_warehouse, *source_dfs, lookup_path)
    assert collect_sorted_rows(log_df) == [
        (days[0], 1, 1, False, None, None),
        (days[1], 3, 1, True, days[1], 2),
        (days[2], 0, 1, False, days[1], 2),
        (days[3], 1, 1, False, days[1], 2),
    ]
    mart_df = batch_warehouse.table(marts.COUNTRY_TIER_ANALYSIS)
    assert (
        collect_sorted_rows(mart_df, "top_product", "tier", "customer_count")
        == [("MUG 2024-03-01", "Steady", 1)] * 2
    )
    assert batch_warehouse.table(CUSTOMER_SNAPSHOT).count() == 4

    for day in days[:2]:
        warehouse_build.build_warehouse(
            incremental_warehouse,
            *(df.filter(f"load_date = '{day}'") for df in source_dfs),
            lookup_path,
        )
    with stopped_at(warehouse_build, "_extend_log"):
        warehouse_build.build_warehouse(incremental_warehouse, *source_dfs, lookup_path)
    incremental_warehouse = reopen_warehouse(incremental_warehouse)
    for _ in range(2):
        assert collect_sorted_rows(
            warehouse_build.build_warehouse(
                incremental_warehouse, *source_dfs, lookup_path
            )
        ) == collect_sorted_rows(log_df)
    for name in (
        warehouse_build.TEST_RESULTS,
        CUSTOMER_SNAPSHOT,
        marts.COUNTRY_PERFORMANCE,
    ):
        assert collect_sorted_rows(
            incremental_warehouse.table(name)
        ) == collect_sorted_rows(batch_warehouse.table(name))
    assert collect_sorted_rows(
        incremental_warehouse.table(staging.STAGED_CUSTOMERS), "load_date"
    ) == [(days[2],), (days[3],)]


def test_build_handles_late_arriving_products(spark):
    day = date(2024, 2, 1)
    warehouse = Warehouse.temporary(spark)
    products_df = frame(
        spark, "product_loads", [(day, "France", "A", "mug", "Low", "10", 1, 1)]
    )
    customers_df = frame(
        spark, "customer_loads", [(day, 1, "France", "10", 1, "2024-01-01")]
    )
    warehouse_build.build_warehouse(warehouse, products_df.limit(0), customers_df)
    with pytest.raises(DataQualityError, match="needs its customers"):
        warehouse_build.build_warehouse(warehouse, products_df, customers_df.limit(0))
    assert collect_sorted_rows(
        warehouse_build.build_warehouse(warehouse, products_df, customers_df)
    ) == [(day, 1, 1, True, day, 1)]
    assert collect_sorted_rows(
        warehouse.table(marts.COUNTRY_PERFORMANCE), "top_product", "customer_count"
    ) == [("MUG", 1)]
    backdated_df = products_df.withColumn("load_date", products_df.load_date - 31)
    with pytest.raises(DataQualityError, match="Never applied.*: 2024-01-01"):
        warehouse_build.build_warehouse(warehouse, backdated_df, customers_df)
