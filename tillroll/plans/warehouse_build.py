"""Build the warehouse models in dependency order.

1. The country lookup, both staging tables and the customer snapshot, from the sources.
2. The test results, from the staging tables.
3. Country performance from the staging tables, then the tier analysis from country performance and the lookup.

Staging tables contain only the loads from the latest build. The snapshot, test results and build log accumulate
across builds.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, last

from tillroll.errors import DataQualityError
from tillroll.operators.countries import CountryMatch
from tillroll.plans import marts
from tillroll.plans.history import CUSTOMER_SNAPSHOT, update_snapshot
from tillroll.plans.model_tests import run_model_tests
from tillroll.plans.progress import (
    compute_load_digests,
    filter_loads_by_date,
    reject_out_of_order_loads,
    find_new_digests,
)
from tillroll.plans.staging import (
    STAGED_CUSTOMERS,
    STAGED_PRODUCTS,
    stage_customers,
    stage_products,
)
from tillroll.session import run_concurrently
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.lookups import read_country_tiers

logger = logging.getLogger(__name__)

TEST_RESULTS = "test_results"
BUILD_LOG = "build_log"


def build_warehouse(
    warehouse: Warehouse,
    product_loads: DataFrame,
    customer_loads: DataFrame,
    lookup: str | None = None,
    match: CountryMatch = "normalized",
) -> DataFrame:
    """Build all models for unprocessed loads and return the build log, with one row per load.

    Every load is staged, tested and applied to the snapshot. The marts are rebuilt from the latest load that
    passes all tests, or left unchanged if none does. A backlog is processed in one pass. The log is published
    last and acts as the checkpoint, so an interrupted build is safe to rerun.

    The latest date is rebuilt when its second source arrives. Out-of-order loads and loads resubmitted with
    different rows are rejected before anything is written.
    """
    log_table = warehouse.versions(BUILD_LOG)
    dates, built_digests = _find_unbuilt_loads(
        {"products": product_loads, "customers": customer_loads}, log_table.notes
    )
    products = filter_loads_by_date(product_loads, dates)
    customers = filter_loads_by_date(customer_loads, dates)
    previous_log = log_table.read_if_present()
    if previous_log is not None:
        if not dates:
            return warehouse.table(BUILD_LOG)
        previous_log = previous_log.filter(f"load_date < DATE'{dates[0]}'")

    build_base_models(warehouse, products, customers, lookup)
    staged_products = warehouse.table(STAGED_PRODUCTS)
    staged_customers = warehouse.table(STAGED_CUSTOMERS)
    test_results = run_model_tests(staged_products, staged_customers)
    if previous_log is not None:
        test_results = test_results.union(
            warehouse.table(TEST_RESULTS).join(previous_log, "load_date", "semi")
        )
    verdicts = (
        filter_loads_by_date(warehouse.publish(TEST_RESULTS, test_results), dates)
        .groupBy("load_date")
        .agg(bool_and("passed").alias("tests_passed"))
    )

    latest_passing_date = (
        verdicts.filter("tests_passed").agg(F.max("load_date")).first()[0]
    )
    if latest_passing_date is not None:
        load_filter = f"load_date = DATE'{latest_passing_date}'"
        build_marts(
            warehouse,
            staged_products.filter(load_filter),
            staged_customers.filter(load_filter),
            match,
        )
    if dates and str(latest_passing_date) != dates[-1]:
        logger.warning(
            "The load of %s failed its tests, so the marts do not show it", dates[-1]
        )
    log_entries = _extend_log(previous_log, verdicts, staged_products, staged_customers)
    return warehouse.publish(BUILD_LOG, log_entries, **built_digests)


def _find_unbuilt_loads(
    sources: Mapping[str, DataFrame], built_digests: Mapping[str, dict[str, str]]
) -> tuple[list[str], dict[str, dict[str, str]]]:
    """Return the dates with a new load in any source, and each source's load digests to record after the build."""
    built_digests = {name: built_digests.get(name, {}) for name in sources}
    incoming_digests = {
        name: compute_load_digests(loads, col("load_date"), "load_date")
        for name, loads in sources.items()
    }
    dates = sorted(
        {
            day
            for name in sources
            for day in find_new_digests(incoming_digests[name], built_digests[name])
        }
    )
    for name in sources:
        reject_out_of_order_loads(dates, built_digests[name])
        if missing_dates := [
            day
            for day in dates
            if day in built_digests[name] and day not in incoming_digests[name]
        ]:
            raise DataQualityError(
                f"Building {missing_dates[0]} again needs its {name} as well"
            )
    return dates, {
        name: built_digests[name] | incoming_digests[name] for name in sources
    }


def build_base_models(
    warehouse: Warehouse, products: DataFrame, customers: DataFrame, lookup: str | None
) -> None:
    """Publish the four models with no upstream models: the lookup, both staging tables and the snapshot."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            marts.COUNTRY_TIERS, read_country_tiers(warehouse.spark, lookup)
        ),
        lambda: warehouse.publish(STAGED_PRODUCTS, stage_products(products)),
        lambda: warehouse.publish(STAGED_CUSTOMERS, stage_customers(customers)),
        lambda: update_snapshot(warehouse.versions(CUSTOMER_SNAPSHOT), customers),
    )
    warehouse.register(CUSTOMER_SNAPSHOT)


def build_marts(
    warehouse: Warehouse, products: DataFrame, customers: DataFrame, match: CountryMatch
) -> None:
    """Publish both marts from staged products and customers."""
    performance = marts.country_performance(products, customers, match)
    performance = warehouse.publish(
        marts.COUNTRY_PERFORMANCE, marts.sort_by_revenue(performance)
    )
    analysis = marts.country_tier_analysis(
        performance, warehouse.table(marts.COUNTRY_TIERS), match
    )
    warehouse.publish(marts.COUNTRY_TIER_ANALYSIS, marts.sort_by_revenue(analysis))


def _extend_log(
    previous_log: DataFrame | None,
    verdicts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    product_counts = products.groupBy("load_date").agg(
        count("*").alias("products"), expr("count_if(product_rank = 1) AS leaders")
    )
    customer_counts = customers.groupBy("load_date").agg(count("*").alias("customers"))
    log_entries = (
        verdicts.join(product_counts, "load_date", "left")
        .join(customer_counts, "load_date", "left")
        .selectExpr(
            "load_date",
            "coalesce(products, 0) AS product_rows",
            "coalesce(customers, 0) AS customer_rows",
            "tests_passed",
            "IF(tests_passed, load_date, NULL) AS mart_load_date",
            "IF(tests_passed, coalesce(leaders, 0), NULL) AS mart_rows",
        )
    )
    if previous_log is not None:
        log_entries = log_entries.union(previous_log)
    forward_fill_window = Window.orderBy("load_date")
    return log_entries.withColumns(
        {
            name: last(name, ignorenulls=True).over(forward_fill_window)
            for name in ("mart_load_date", "mart_rows")
        }
    )
