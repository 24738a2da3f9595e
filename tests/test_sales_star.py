from datetime import datetime
from decimal import Decimal
from hashlib import md5
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    frame,
    make_order_line,
    collect_sorted_rows,
    write_csv,
    write_tables,
)
from tillroll.errors import DataQualityError
from tillroll.operators.gates import check_references
from tillroll.plans.sales_star import (
    DIMENSION_KEYS,
    FACT_TABLE,
    build_sales_star,
    publish_star_schema,
    read_sales,
    build_star_schema,
)
from tillroll.session import session_settings
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import table_path

TIERS = [("France", "Gold", "Europe")]

# Synthetic data: one sale with an escape sequence in its description, and one deliberately malformed record.
MARKETPLACE_CSV = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
M1,a,caf\\xe9 mug,3,6/1/2024 9:00,0.3333,1,FRANCE
M2,a,mug,three,6/1/2024 9:00,1.00,1,FRANCE
"""


def build_test_star_tables(spark, *lines):
    return build_star_schema(
        {"web": frame(spark, "order_lines", lines)},
        frame(spark, "country_tiers", TIERS),
    )


def collect_warehouse_tables(warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.path, warehouse.database)
    return {
        name: collect_sorted_rows(reopened.table(name))
        for name in (FACT_TABLE, *DIMENSION_KEYS)
    }


def test_channels_share_dimensions_and_rebuild_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        order_lines=[
            make_order_line(),
            make_order_line(),
            make_order_line(quantity=-1),
            make_order_line(invoice_no="2", stock_code=None, country=None),
        ],
        legacy_lines=[
            ("L1", " A\t", "Café Mug", 2, -1, "4", 1, "Peru", None),
            ("L2", "B", "JUG", 1, None, "1", 2, "france ", None),
        ],
        country_tiers=TIERS,
    )
    web_path, archive_path, lookup_path = (
        table_path(data_dir, name)
        for name in ("order_lines", "legacy_lines", "country_tiers")
    )
    marketplace_path = write_csv(tmp_path / "orders.csv", MARKETPLACE_CSV)
    quarantine_path = str(tmp_path / "quarantine")
    warehouse = Warehouse.temporary(spark)
    build_sales_star(
        warehouse,
        web_path,
        marketplace_path,
        archive_path,
        quarantine_path,
        lookup_path,
    )

    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    columns = (
        "invoice_no",
        "channel",
        "amount",
        "product_name",
        "first_purchase",
        "country",
        "world_region",
    )
    assert collect_sorted_rows(read_sales(warehouse), *columns) == [
        ("1", "web", Decimal("2.5"), "CAFÉ MUG", pre_epoch_ts, "FRANCE", "Europe"),
        ("1", "web", Decimal("2.5"), "CAFÉ MUG", pre_epoch_ts, "FRANCE", "Europe"),
        ("2", "web", Decimal("2.5"), "MUG", pre_epoch_ts, None, None),
        ("L1", "archive", Decimal("8"), "CAFÉ MUG", pre_epoch_ts, "PERU", None),
        ("L2", "archive", Decimal("1"), "JUG", None, "FRANCE", "Europe"),
        (
            "M1",
            "marketplace",
            Decimal("0.9999"),
            "CAFÉ MUG",
            pre_epoch_ts,
            "FRANCE",
            "Europe",
        ),
    ]
    first_build = collect_warehouse_tables(warehouse)
    assert (md5(b"A").hexdigest(), "A", "CAFÉ MUG") in first_build["dim_product"]

    build_sales_star(
        warehouse,
        web_path,
        marketplace_path,
        archive_path,
        quarantine_path,
        lookup_path,
    )
    assert collect_warehouse_tables(warehouse) == first_build
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "record_no", "reason"
    ) == [(2, "quantity")]


def test_invalid_star_schema_is_rejected_on_publish_and_read(spark):
    warehouse = Warehouse.temporary(spark)
    publish_star_schema(warehouse, build_test_star_tables(spark, make_order_line()))
    published = collect_warehouse_tables(warehouse)
    tables = build_test_star_tables(
        spark, make_order_line(), make_order_line(customer_id=2, stock_code="B")
    )

    with pytest.raises(DataQualityError, match="dim_product: 2 keys are repeated"):
        publish_star_schema(
            warehouse,
            tables
            | {"dim_product": tables["dim_product"].union(tables["dim_product"])},
        )
    with pytest.raises(DataQualityError, match="dim_customer: 1 facts have no row"):
        publish_star_schema(
            warehouse,
            tables | {"dim_customer": tables["dim_customer"].filter("customer_id = 1")},
        )
    assert collect_warehouse_tables(warehouse) == published

    warehouse.publish("dim_country", tables["dim_country"], build="stopped")
    with pytest.raises(DataQualityError, match="different builds"):
        read_sales(warehouse)


def test_single_integrity_check_finds_null_duplicate_and_missing_keys_in_all_dimensions(
    spark,
):
    warehouse = Warehouse.temporary(spark)
    tables = build_test_star_tables(
        spark, *[make_order_line(stock_code="1", country=None)] * 2
    )
    # Product "1" has the same surrogate key as customer 1, but must not satisfy the customer foreign key.
    invalid_tables = {
        FACT_TABLE: tables[FACT_TABLE].withColumn(
            "country_key", lit(None).cast("string")
        ),
        "dim_customer": tables["dim_customer"].limit(0),
        "dim_product": tables["dim_product"].union(tables["dim_product"]),
    }
    with patch(
        "tillroll.plans.sales_star.check_references", wraps=check_references
    ) as check_spy:
        with pytest.raises(DataQualityError) as exc_info:
            publish_star_schema(warehouse, tables | invalid_tables)
    assert (
        check_spy.call_count == 1 and not warehouse.versions(FACT_TABLE).version.number
    )
    assert str(exc_info.value).split("; ") == [
        "dim_country: 2 facts have no row",
        "dim_customer: 2 facts have no row",
        "dim_product: 1 keys are repeated",
    ]


def test_fact_keys_are_derived_without_shuffle(spark, capsys):
    build_test_star_tables(spark, make_order_line())[FACT_TABLE].explain()
    assert "Exchange" not in capsys.readouterr().out


def count_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_row_count = (
        records_written.get().value() if plan.nodeName() == "Exchange" else 0
    )
    return node_row_count + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_large_dimension_joins_shuffle_only_sales_with_rare_keys(spark):
    hot_key_rows = [
        make_order_line(invoice_no=str(n), customer_id=n % 5, stock_code=f"P{n % 7}")
        for n in range(3000)
    ]
    rare_key_rows = [
        make_order_line(customer_id=100 + n, stock_code=f"S{n}") for n in range(100)
    ]
    mixed_key_rows = [
        make_order_line(customer_id=1, stock_code=None, country=None),
        make_order_line(customer_id=999, stock_code="P1"),
    ]
    warehouse = Warehouse.temporary(spark)
    publish_star_schema(
        warehouse,
        build_test_star_tables(spark, *hot_key_rows, *rare_key_rows, *mixed_key_rows),
    )
    expected = collect_sorted_rows(read_sales(warehouse))
    assert len(expected) == 3102

    low_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "500",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, low_broadcast_conf):
        sales_df = read_sales(warehouse)
        assert collect_sorted_rows(sales_df) == expected
        assert (
            0
            < count_shuffled_rows(sales_df._jdf.queryExecution().executedPlan())
            < len(hot_key_rows) / 3
        )


def test_each_large_dimension_adds_only_one_fact_table_scan(spark, capsys):
    hot_key_rows = [
        make_order_line(invoice_no=str(n), customer_id=n % 5, stock_code=f"P{n % 7}")
        for n in range(300)
    ]
    reseller_rows = [
        make_order_line(customer_id=1, stock_code=f"S{n}") for n in range(200)
    ]
    rare_key_rows = [
        make_order_line(
            customer_id=100 + n, stock_code=f"{'PS'[n % 2]}{n % 7}", country=f"C{n}"
        )
        for n in range(100)
    ]
    null_rows = [
        make_order_line(
            customer_id=n,
            invoice_no=None,
            stock_code=None,
            invoice_date=None,
            country=None,
        )
        for n in (1, 999)
    ]
    lines = [
        *hot_key_rows,
        *reseller_rows,
        *rare_key_rows,
        *null_rows,
        *null_rows,
        make_order_line(customer_id=998, stock_code="P1"),
        *[make_order_line()] * 300,
    ]
    warehouse = Warehouse.temporary(spark)
    publish_star_schema(warehouse, build_test_star_tables(spark, *lines))
    expected = collect_sorted_rows(read_sales(warehouse))
    assert len(expected) == len(lines)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        sales_df = read_sales(warehouse)
        sales_df.explain()
        assert capsys.readouterr().out.count(f".{FACT_TABLE}[") == 1 + len(
            DIMENSION_KEYS
        )
        assert collect_sorted_rows(sales_df) == expected
