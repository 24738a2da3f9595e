"""End-to-end daily pipelines, each a single Spark application from raw order files to published results.

Stages run sequentially and a failure stops all downstream stages. A run is identified by a ``run_id``, usually
its date. Rerunning with the same id skips completed stages and retries the incomplete one, which is safe because
every stage is idempotent. A new id starts from the first stage.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.filesystem import create_json, exists, validate_path_component
from tillroll.operators.countries import CountryMatch
from tillroll.plans.ingest import ingest_basic, ingest_strict
from tillroll.plans.loads import append_documents, load_tables
from tillroll.plans.marts import COUNTRY_TIER_ANALYSIS
from tillroll.plans.model_tests import run_model_tests
from tillroll.plans.staging import STAGED_CUSTOMERS, STAGED_PRODUCTS
from tillroll.plans.transform import (
    store_customer_metrics,
    store_top_products,
    transform_strict,
)
from tillroll.plans.warehouse_build import TEST_RESULTS, build_base_models, build_marts
from tillroll.session import run_concurrently
from tillroll.sinks.documents import DocumentCounts
from tillroll.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

PRODUCT_TABLE = "product_revenue"
CUSTOMER_TABLE = "customer_rfm"

# Schema of the documents published by the basic flow.
RANKING_SCHEMA = (
    "country string, stock_code string, description string, customer_tier string,"
    " total_revenue decimal(38,4), order_count bigint, revenue_rank int"
)


class PipelineRun:
    """A pipeline run whose outputs and stage completion markers are stored in ``<output>/<flow>/<run_id>``."""

    def __init__(self, spark: SparkSession, output: str, flow: str, run_id: str):
        self.spark = spark
        self.folder = f"{output}/{flow}/{validate_path_component(run_id)}"
        self.lines = f"{self.folder}/cleaned_lines"
        self.quarantine = f"{self.folder}/quarantine"
        self.products = f"{self.folder}/{PRODUCT_TABLE}"
        self.customers = f"{self.folder}/{CUSTOMER_TABLE}"

    def stage(self, name: str, *steps: Callable[[], object]) -> None:
        """Run a stage's independent steps concurrently, unless a previous attempt completed the stage."""
        marker_path = f"{self.folder}/finished/{name}.json"
        if exists(self.spark, marker_path):
            logger.info("Stage %s is already finished", name)
            return
        run_concurrently(self.spark, *steps)
        create_json(
            self.spark,
            marker_path,
            {"application": self.spark.sparkContext.applicationId},
        )


def run_to_documents(
    spark: SparkSession, source: str, output: str, collection: str, run_id: str
) -> DocumentCounts:
    """The basic flow: ingest, store the ranking and customer metrics, and append the ranking as documents."""
    run = PipelineRun(spark, output, "basic", run_id)
    run.stage("ingest", lambda: ingest_basic(spark, source, run.lines, run.quarantine))
    run.stage(
        "transform",
        lambda: store_top_products(spark, run.lines, run.products),
        lambda: store_customer_metrics(spark, run.lines, run.customers),
    )
    return append_documents(spark, run.products, collection, batch=run_id)


def run_to_warehouse(
    warehouse: Warehouse, source: str, output: str, run_id: str
) -> None:
    """Run the strict flow: ingest and validate, write product and customer metrics, and reload both tables."""
    spark = warehouse.spark
    run = PipelineRun(spark, output, "strict", run_id)
    run.stage("ingest", lambda: ingest_strict(spark, source, run.lines, run.quarantine))
    run.stage(
        "transform",
        lambda: transform_strict(spark, run.lines, run.products, run.customers),
    )
    run.stage(
        "load",
        lambda: load_tables(
            warehouse, {PRODUCT_TABLE: run.products, CUSTOMER_TABLE: run.customers}
        ),
    )


def run_to_marts(
    warehouse: Warehouse,
    source: str,
    output: str,
    run_id: str,
    lookup: str | None = None,
    match: CountryMatch = "normalized",
) -> DataFrame:
    """Run :func:`run_to_warehouse`, then staging, snapshot, tests and marts, and return the tier analysis.

    Test results are stored for review; failing tests do not block the marts.
    """
    run_to_warehouse(warehouse, source, output, run_id)
    run = PipelineRun(warehouse.spark, output, "strict", run_id)
    source_tables = warehouse.table(PRODUCT_TABLE), warehouse.table(CUSTOMER_TABLE)
    run.stage(
        "base_models", lambda: build_base_models(warehouse, *source_tables, lookup)
    )
    staging_tables = warehouse.table(STAGED_PRODUCTS), warehouse.table(STAGED_CUSTOMERS)
    run.stage(
        "tests_and_marts",
        lambda: warehouse.publish(TEST_RESULTS, run_model_tests(*staging_tables)),
        lambda: build_marts(warehouse, *staging_tables, match),
    )
    return warehouse.table(COUNTRY_TIER_ANALYSIS)
