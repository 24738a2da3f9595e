"""Command-line interface: ``python -m tillroll COMMAND ...``.

Each command maps to a function. Required parameters become positional arguments and the rest become options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import queries as analytics_queries
from tillroll.analytics import sampling, sketches
from tillroll.errors import DataQualityError
from tillroll.learning import queries as learning_queries
from tillroll.operators.countries import CountryMatch
from tillroll.plans import (
    compaction,
    daily,
    history,
    incremental,
    ingest,
    loads,
    staging,
    transform,
    warehouse_build,
)
from tillroll.plans import queries as plan_queries
from tillroll.plans.model_tests import assert_models_pass
from tillroll.plans.sales_star import build_sales_star
from tillroll.quality import queries as quality_queries
from tillroll.quality.files import (
    infer_schemas,
    summarize_csv_files,
    summarize_parquet_files,
)
from tillroll.session import build_session
from tillroll.sinks.keyed import read_current_snapshot
from tillroll.sinks.versioned import VersionedTable
from tillroll.sinks.warehouse import DEFAULT_DATABASE, Warehouse
from tillroll.sources.csv_files import is_parquet_input
from tillroll.sources.lookups import read_country_tiers
from tillroll.sources.order_records import read_records
from tillroll.sources.tables import read_lines, read_parquet
from tillroll.streaming import cancellations, sessions, totals
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import queries as stream_queries
from tillroll.streaming.landing import Landing

logger = logging.getLogger(__name__)

StreamJob = Literal[
    "clean",
    "distinct",
    "customers",
    "products",
    "hourly",
    "verdicts",
    "sessions",
    "cancellations",
]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions by name. Each takes a Spark session and a data directory."""
    modules = (
        plan_queries,
        quality_queries,
        analytics_queries,
        stream_queries,
        learning_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query on a data directory, and show its first rows or write it to a new Parquet directory."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data_dir), output, rows)


def show(
    spark: SparkSession,
    table: str,
    file_format: Literal["parquet", "json"] = "parquet",
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Preview a warehouse table, history table or streaming output, or copy it to a new Parquet directory."""
    _write_or_show(read_current_snapshot(spark, table, file_format), output, rows)


def list_superseded(spark: SparkSession, table: str, keep: int = 2) -> None:
    """List the directories of an idle versioned table that its latest versions no longer reference."""
    for directory in VersionedTable(spark, table).superseded_folders(keep):
        print(directory)


def summarize_files(
    spark: SparkSession,
    source: str,
    kind: Literal["auto", "csv", "parquet"] = "auto",
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Count the rows in each CSV or Parquet input file, and report empty, corrupt or incomplete files.

    Use ``--kind csv`` for CSV files whose records are stored in a Parquet archive.
    """
    is_parquet = (
        is_parquet_input(spark, source) if kind == "auto" else kind == "parquet"
    )
    _write_or_show(
        (summarize_parquet_files if is_parquet else summarize_csv_files)(spark, source),
        output,
        rows,
    )


def detect_file_schemas(
    spark: SparkSession, source: str, output: str | None = None, rows: int = 20
) -> None:
    """Infer the schema of each CSV input file from all its values."""
    _write_or_show(infer_schemas(read_records(spark, source)), output, rows)


def drop_redeliveries(spark: SparkSession, source: str, output: str) -> None:
    """Copy order lines to a new Parquet directory, keeping only the latest delivery of each invoice."""
    incremental.drop_redelivered_invoices(read_lines(spark, source)).write.parquet(
        output
    )


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=40)


def upsert_documents(spark: SparkSession, source: str, collection: str) -> None:
    """Upsert customer loads into a collection with one JSON document per customer and country."""
    loads.upsert_customer_documents(read_parquet(spark, source), collection)


def load_table(
    spark: SparkSession,
    source: str,
    warehouse: str,
    name: str,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Overwrite a warehouse table with the source Parquet files."""
    loads.load_table(Warehouse(spark, warehouse, database), source, name)


def load_table_by_date(
    spark: SparkSession,
    source: str,
    warehouse: str,
    name: str,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Overwrite a warehouse table with each source load in date order."""
    loads.load_table_by_date(Warehouse(spark, warehouse, database), source, name)


def build_warehouse(
    spark: SparkSession,
    product_loads: str,
    customer_loads: str,
    warehouse: str,
    lookup: str | None = None,
    match: CountryMatch = "normalized",
    database: str = DEFAULT_DATABASE,
) -> None:
    """Build the lookup, staging, history and mart tables from unprocessed loads, and run the data tests."""
    sources = read_parquet(spark, product_loads), read_parquet(spark, customer_loads)
    warehouse_build.build_warehouse(
        Warehouse(spark, warehouse, database), *sources, lookup, match
    )


def build_star(
    spark: SparkSession,
    web: str,
    marketplace: str,
    archive: str,
    warehouse: str,
    quarantine: str,
    lookup: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Merge the sales of all three channels into a fact table with product, customer and country dimensions."""
    build_sales_star(
        Warehouse(spark, warehouse, database),
        web,
        marketplace,
        archive,
        quarantine,
        lookup,
    )


def check_models(spark: SparkSession, products: str, customers: str) -> None:
    """Run only the 15 data tests on the product and customer sources, and fail if any test fails."""
    assert_models_pass(
        staging.stage_products(read_parquet(spark, products)),
        staging.stage_customers(read_parquet(spark, customers)),
    )


def snapshot(
    spark: SparkSession,
    source: str,
    table: str,
    strategy: Literal["timestamp", "values"] = "timestamp",
) -> None:
    """Merge customer loads into a history table, detecting changes by last purchase time or by any value."""
    update = (
        history.update_snapshot
        if strategy == "timestamp"
        else history.update_change_history
    )
    update(VersionedTable(spark, table), read_parquet(spark, source))


def repair_snapshot(
    spark: SparkSession,
    source: str,
    table: str,
    add: date | None = None,
    withdraw: date | None = None,
) -> None:
    """Apply a late-arriving load to a snapshot, or roll back a bad one. The source must contain all applied loads."""
    load_dates = ([load_date] if load_date else [] for load_date in (add, withdraw))
    history.repair_snapshot(
        VersionedTable(spark, table), read_parquet(spark, source), *load_dates
    )


def merge_metrics(spark: SparkSession, source: str, table: str) -> None:
    """Merge the order lines of whole landing days into the stored customer metrics."""
    incremental.merge_customer_metrics(
        VersionedTable(spark, table), read_lines(spark, source)
    )


def build_daily_revenue(spark: SparkSession, source: str, output: str) -> None:
    """Rebuild the daily revenue table, excluding late-arriving sales."""
    incremental.build_daily_revenue(read_lines(spark, source), output)


def backfill_daily_revenue(
    spark: SparkSession, source: str, output: str, first: date, last: date
) -> None:
    """Backfill a date range in the daily revenue table, including late-arriving sales."""
    incremental.backfill_daily_revenue(read_lines(spark, source), output, first, last)


def run_to_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    warehouse: str,
    run_id: str,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Run or resume the strict pipeline, from order CSV files to the two warehouse source tables."""
    daily.run_to_warehouse(
        Warehouse(spark, warehouse, database), source, output, run_id
    )


def run_to_marts(
    spark: SparkSession,
    source: str,
    output: str,
    warehouse: str,
    run_id: str,
    lookup: str | None = None,
    match: CountryMatch = "normalized",
    database: str = DEFAULT_DATABASE,
) -> None:
    """Run or resume the strict pipeline end to end, from order CSV files to the country marts."""
    daily.run_to_marts(
        Warehouse(spark, warehouse, database), source, output, run_id, lookup, match
    )


def sketch_customers(spark: SparkSession, source: str, output: str) -> None:
    """Overwrite the stored customer sketches for each country and month."""
    sketches.store_customer_sketches(read_lines(spark, source), output)


def sample_customers(
    spark: SparkSession, source: str, output: str, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write all order lines for a deterministic sample of customers."""
    sampling.write_customer_sample(read_parquet(spark, source), output, fraction, seed)


def stream(
    spark: SparkSession,
    job: StreamJob,
    landing: str,
    output: str,
    lookup: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> None:
    """Run a streaming job on the available landing files, or keep it running if a poll interval is given."""
    jobs = {
        "clean": stream_ingest.clean_on_arrival,
        "distinct": stream_ingest.pass_distinct_lines,
        "customers": totals.keep_customer_metrics,
        "products": partial(
            totals.keep_product_board, tiers=read_country_tiers(spark, lookup)
        ),
        "hourly": totals.keep_hourly_revenue,
        "verdicts": totals.keep_file_verdicts,
        "sessions": sessions.keep_customer_sessions,
        "cancellations": cancellations.spot_cancellations,
    }
    jobs[job](Landing(spark, landing, files_per_batch, poll_interval), output)


COMMANDS: tuple[Callable[..., Any], ...] = (
    query,
    show,
    list_superseded,
    summarize_files,
    detect_file_schemas,
    drop_redeliveries,
    ingest.ingest_basic,
    ingest.ingest_strict,
    ingest.ingest_by_header,
    ingest.quarantine_rejects,
    ingest.repair_timestamps,
    compaction.compact_files,
    transform.store_top_products,
    transform.store_customer_metrics,
    transform.transform_strict,
    transform.store_tiered_sales,
    loads.append_documents,
    upsert_documents,
    load_table,
    load_table_by_date,
    build_warehouse,
    build_star,
    check_models,
    snapshot,
    repair_snapshot,
    merge_metrics,
    build_daily_revenue,
    backfill_daily_revenue,
    daily.run_to_documents,
    run_to_warehouse,
    run_to_marts,
    sketch_customers,
    sample_customers,
    stream,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail order jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        help_text = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=help_text.split("\n")[0],
            description=help_text,
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_get_argument_options(parameter.annotation)
                )
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_get_argument_options(parameter.annotation),
                )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    arg_type = (get_args(annotation) or (annotation,))[0]
    return {
        "type": {date: date.fromisoformat, dict[str, str]: json.loads}.get(
            arg_type, arg_type
        )
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if an input is missing or a data quality check fails."""
    parameters = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        parameters.pop("command")(
            SparkSession.getActiveSession() or build_session(), **parameters
        )
    except (DataQualityError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0
