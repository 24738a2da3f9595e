"""Batch job entry points that take a Spark session and a data directory.

Each runs its job from scratch in a temporary workspace and returns the job's output. Stateful jobs run twice,
first on the backlog and then on the latest load, as they do in production.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.times import month_start
from tillroll.operators.calendar import collect_load_dates
from tillroll.operators.countries import COUNTRY_MATCHES, CountryMatch
from tillroll.plans import (
    daily,
    history,
    incremental,
    ingest,
    load_reports,
    loads,
    marts,
    staging,
    transform,
)
from tillroll.plans.sales_star import build_sales_star, read_sales
from tillroll.session import run_concurrently
from tillroll.sinks.documents import DocumentCollection
from tillroll.sinks.versioned import VersionedTable
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.workspace import materialize, create_temp_output_path, create_workspace

MID_YEAR = datetime(2024, 7, 1)
LATE_LOAD = date(2024, 7, 1)
BAD_LOAD = date(2024, 9, 1)

# Export formats for document collections, mapped to their options.
EXPORT_TARGETS = {"json": {"compression": "gzip"}, "csv": {"sep": ";"}, "orc": {}}

_RUN_ID = "trial"

# The two warehouse sources, as (target table, source table, amount column).
_SOURCES = (
    (daily.PRODUCT_TABLE, "product_loads", "total_revenue"),
    (daily.CUSTOMER_TABLE, "customer_loads", "monetary"),
)


def ingest_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest marketplace CSV orders as typed order lines, excluding guest orders and returns."""
    work_dir = create_workspace(spark, "ingest")
    source = table_path(data_dir, "order_csv")
    return cast_decimals_to_double(
        ingest.ingest_basic(
            spark, source, f"{work_dir}/lines", f"{work_dir}/quarantine"
        ).lines
    )


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest marketplace CSV orders as validated sales, decoding escapes and adding line totals."""
    work_dir = create_workspace(spark, "ingest")
    source = table_path(data_dir, "order_csv")
    return cast_decimals_to_double(
        ingest.ingest_strict(
            spark, source, f"{work_dir}/lines", f"{work_dir}/quarantine"
        ).lines
    )


def ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest marketplace CSV orders with basic cleaning, resolving each file's columns by header name."""
    work_dir = create_workspace(spark, "ingest")
    source = table_path(data_dir, "order_csv")
    lines = ingest.ingest_by_header(
        spark, source, f"{work_dir}/lines", f"{work_dir}/quarantine"
    ).lines
    return cast_decimals_to_double(lines.drop("other_columns"))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined CSV records with their source location and the reason parsing failed."""
    return ingest.quarantine_rejects(
        spark, table_path(data_dir, "order_csv"), create_temp_output_path(spark)
    )


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the legacy archive, converting timestamps from nanoseconds to microseconds."""
    return cast_decimals_to_double(
        ingest.repair_timestamps(
            spark, table_path(data_dir, "legacy_lines"), create_temp_output_path(spark)
        )
    )


def top_products_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per country by unrounded revenue, after basic cleaning."""
    return cast_decimals_to_double(
        transform.store_top_products(
            spark, table_path(data_dir, "order_lines"), create_temp_output_path(spark)
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, line count and latest purchase per customer and country, after basic cleaning."""
    source = table_path(data_dir, "order_lines")
    return cast_decimals_to_double(
        transform.store_customer_metrics(spark, source, create_temp_output_path(spark))
    )


def transform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's five best products by rounded revenue, stored with the customer metrics behind gates."""
    work_dir = create_workspace(spark, "transform")
    source = table_path(data_dir, "order_lines")
    products, _ = transform.transform_strict(
        spark, source, f"{work_dir}/products", f"{work_dir}/customers"
    )
    return cast_decimals_to_double(products)


def tiered_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with both country-based tiers, from a table partitioned by month."""
    source = table_path(data_dir, "order_lines")
    lookup = table_path(data_dir, "country_tiers")
    return cast_decimals_to_double(
        transform.store_tiered_sales(
            spark, source, create_temp_output_path(spark), lookup
        )
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the documents that each product and customer load appends to its collection."""

    def load_collection(name: str, source: str, amount_column: str) -> DataFrame:
        collection_path = create_temp_output_path(spark)
        loads.append_documents(spark, table_path(data_dir, source), collection_path)
        documents = DocumentCollection(spark, collection_path).read(SCHEMAS[source])
        return load_reports.summarize_appends(documents, name, amount_column)

    return _run_for_both_sources(spark, load_collection)


def export_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product and customer loads to compressed JSON, CSV and ORC, and read them back."""

    def export(file_format: str, name: str, source: str) -> DataFrame:
        target = create_temp_output_path(spark)
        options = EXPORT_TARGETS[file_format]
        loads.append_documents(
            spark, table_path(data_dir, source), target, None, file_format, options
        )
        records = DocumentCollection(spark, target, file_format, options).read(
            SCHEMAS[source]
        )
        return records.select(
            lit(file_format).alias("target_format"), lit(name).alias("collection"), "*"
        )

    exports = (
        partial(export, fmt, name, source)
        for fmt in EXPORT_TARGETS
        for name, source, _ in _SOURCES
    )
    return cast_decimals_to_double(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            run_concurrently(spark, *exports),
        )
    )


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that each product and customer load inserts and overwrites in its warehouse table."""
    warehouse = Warehouse.temporary(spark)

    def load_table(name: str, source: str, amount_column: str) -> DataFrame:
        loaded, replaced = loads.load_table_by_date(
            warehouse, table_path(data_dir, source), name
        )
        return load_reports.summarize_overwrites(loaded, replaced, name, amount_column)

    return _run_for_both_sources(spark, load_table)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer loads and return the collection, with one document per customer and country."""
    backlog, latest_load = _split_latest_load(
        read_table(spark, data_dir, "customer_loads"), col("load_date")
    )
    collection_path = create_temp_output_path(spark)
    loads.upsert_customer_documents(backlog, collection_path)
    return cast_decimals_to_double(
        loads.upsert_customer_documents(latest_load, collection_path)
    )


def daily_document_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic daily pipeline on the CSV orders and return the published product documents."""
    work_dir = create_workspace(spark, "run")
    source = table_path(data_dir, "order_csv")
    daily.run_to_documents(spark, source, work_dir, f"{work_dir}/documents", _RUN_ID)
    return cast_decimals_to_double(
        DocumentCollection(spark, f"{work_dir}/documents").read(daily.RANKING_SCHEMA)
    )


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict daily pipeline on the CSV orders and return the loaded customer table."""
    warehouse = Warehouse.temporary(spark)
    daily.run_to_warehouse(
        warehouse,
        table_path(data_dir, "order_csv"),
        create_temp_output_path(spark),
        _RUN_ID,
    )
    return cast_decimals_to_double(warehouse.table(daily.CUSTOMER_TABLE))


def csv_to_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV orders to marts and return the country tier analysis."""
    source = table_path(data_dir, "order_csv")
    lookup = table_path(data_dir, "country_tiers")
    return cast_decimals_to_double(
        daily.run_to_marts(
            Warehouse.temporary(spark),
            source,
            create_temp_output_path(spark),
            _RUN_ID,
            lookup,
        )
    )


def stg_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product loads with cleaned text and rounded revenue."""
    staged = staging.stage_products(read_table(spark, data_dir, "product_loads"))
    return cast_decimals_to_double(
        Warehouse.temporary(spark).publish(staging.STAGED_PRODUCTS, staged)
    )


def stg_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the highest-spend row per load and customer, with rounded spend."""
    staged = staging.stage_customers(read_table(spark, data_dir, "customer_loads"))
    return cast_decimals_to_double(
        Warehouse.temporary(spark).publish(staging.STAGED_CUSTOMERS, staged)
    )


def country_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, mean spend and mean frequency per load and country, even without a top product."""
    customers = staging.stage_customers(read_table(spark, data_dir, "customer_loads"))
    return cast_decimals_to_double(marts.country_customer_metrics(customers))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load's top product and customer metrics per country, under both ways of matching countries."""
    mart = _union_match_modes(_make_performance_builder(spark, data_dir))
    return cast_decimals_to_double(
        Warehouse.temporary(spark).publish(marts.COUNTRY_PERFORMANCE, mart)
    )


def country_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country performance with tier and world region, for both country match modes."""
    warehouse = Warehouse.temporary(spark)
    tiers = warehouse.publish(
        marts.COUNTRY_TIERS, read_table(spark, data_dir, "country_tiers")
    )
    build_performance = _make_performance_builder(spark, data_dir)
    mart = _union_match_modes(
        lambda match: marts.country_tier_analysis(
            build_performance(match), tiers, match
        )
    )
    return cast_decimals_to_double(warehouse.publish(marts.COUNTRY_TIER_ANALYSIS, mart))


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, adding a version whenever the last purchase time advances."""
    customer_loads = read_table(spark, data_dir, "customer_loads")
    return _merge_in_two_runs(history.update_snapshot, customer_loads, col("load_date"))


def repair_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each version changes when the July load arrives late and the September load is rolled back."""
    customer_loads = read_table(spark, data_dir, "customer_loads")
    table = VersionedTable(spark, create_temp_output_path(spark))
    is_late = col("load_date") == LATE_LOAD
    history.update_snapshot(table, customer_loads.filter(~is_late))
    late_dates = collect_load_dates(customer_loads.filter(is_late))
    return cast_decimals_to_double(
        history.repair_snapshot(
            table, customer_loads, add=late_dates, withdraw=[BAD_LOAD]
        )
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, adding a version on every change and closing it on deletion."""
    customer_loads = read_table(spark, data_dir, "customer_loads")
    return _merge_in_two_runs(
        history.update_change_history, customer_loads, col("load_date")
    )


def snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current version, flagged if it is stale compared with the latest load."""
    customer_loads = read_table(spark, data_dir, "customer_loads")
    return cast_decimals_to_double(
        history.get_current_customers(
            history.build_snapshot_versions(customer_loads), customer_loads
        )
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend as of mid-2024 and the additional spend since then."""
    versions = history.build_snapshot_versions(
        read_table(spark, data_dir, "customer_loads")
    )
    return cast_decimals_to_double(history.get_customers_as_of(versions, MID_YEAR))


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each web sale to the version of the customer's store record that was valid at the time of sale."""
    versions = history.build_snapshot_versions(
        read_table(spark, data_dir, "customer_loads")
    )
    return cast_decimals_to_double(
        history.join_sales_to_customer_history(
            read_table(spark, data_dir, "order_lines"), versions
        )
    )


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive customer loads."""
    return cast_decimals_to_double(
        history.diff_consecutive_loads(read_table(spark, data_dir, "customer_loads"))
    )


def incremental_rfm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer metrics, kept by merging monthly batches of lines into the stored table."""
    lines = read_table(spark, data_dir, "order_lines")
    return _merge_in_two_runs(
        incremental.merge_customer_metrics, lines, month_start("landed_at")
    )


def daily_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue per day and country from on-time sales, then backfill late-arriving sales."""
    lines = read_table(spark, data_dir, "order_lines")
    output = create_temp_output_path(spark)
    daily_revenue, late_date_range = run_concurrently(
        spark,
        lambda: incremental.build_daily_revenue(lines, output),
        lambda: incremental.get_late_sale_date_range(lines),
    )
    if late_date_range:
        daily_revenue = incremental.backfill_daily_revenue(
            lines, output, *late_date_range
        )
    return cast_decimals_to_double(daily_revenue.drop("sale_month"))


def drop_redelivered_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines by dropping the copies of invoices redelivered in later files."""
    return cast_decimals_to_double(
        incremental.drop_redelivered_invoices(
            read_table(spark, data_dir, "order_lines")
        )
    )


def sales_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return all web, marketplace and archive sales joined to their dimensions."""
    warehouse = Warehouse.temporary(spark)
    sources = (
        table_path(data_dir, name)
        for name in ("order_lines", "order_csv", "legacy_lines")
    )
    build_sales_star(
        warehouse,
        *sources,
        create_temp_output_path(spark),
        table_path(data_dir, "country_tiers"),
    )
    sale_columns = ("channel", "invoice_no", "sold_at", "amount")
    product_columns = ("product_key", "stock_code", "product_name")
    customer_columns = ("customer_id", "first_purchase", "country", "world_region")
    return cast_decimals_to_double(
        read_sales(warehouse).select(*sale_columns, *product_columns, *customer_columns)
    )


def _run_for_both_sources(
    spark: SparkSession, load: Callable[[str, str, str], DataFrame]
) -> DataFrame:
    products, customers = run_concurrently(
        spark, *(partial(load, *source) for source in _SOURCES)
    )
    return cast_decimals_to_double(products.union(customers))


def _make_performance_builder(
    spark: SparkSession, data_dir: str
) -> Callable[[CountryMatch], DataFrame]:
    products = staging.stage_products(read_table(spark, data_dir, "product_loads"))
    customers = staging.stage_customers(read_table(spark, data_dir, "customer_loads"))
    return partial(
        marts.country_performance,
        products,
        materialize(customers.drop("last_purchase")),
    )


def _union_match_modes(build: Callable[[CountryMatch], DataFrame]) -> DataFrame:
    def build_labelled_mart(match: CountryMatch) -> DataFrame:
        mart = build(match)
        return mart.select(
            "load_date", lit(match).alias("country_match"), *mart.columns[1:]
        )

    return reduce(DataFrame.union, map(build_labelled_mart, COUNTRY_MATCHES))


def _split_latest_load(rows: DataFrame, load: Column) -> tuple[DataFrame, DataFrame]:
    latest_load = lit(rows.agg(F.max(load)).first()[0])
    return rows.filter(load < latest_load), rows.filter(load == latest_load)


def _merge_in_two_runs(
    merge: Callable[[VersionedTable, DataFrame], DataFrame],
    rows: DataFrame,
    load: Column,
) -> DataFrame:
    backlog, latest_load = _split_latest_load(rows, load)
    table = VersionedTable(
        rows.sparkSession, create_temp_output_path(rows.sparkSession)
    )
    merge(table, backlog)
    return cast_decimals_to_double(merge(table, latest_load))
