"""Compare every query that has an exact result with its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, write_tables
from tillroll.cli import named_queries
from tillroll.errors import DataQualityError
from tillroll.session import session_settings
from tillroll.specs import load_sql, list_sql_queries

QUERIES = named_queries()
PACKAGES = ("plans", "quality", "analytics", "streaming")
STATEMENTS = {
    name: load_sql(package, name)
    for package in PACKAGES
    for name in list_sql_queries(package)
}

# Jobs whose data quality checks fail on empty input.
QUALITY_GATED_QUERIES = {
    "ingest_strict",
    "transform_strict",
    "load_warehouse_tables",
    "daily_warehouse_run",
    "csv_to_marts_run",
}

CASES = [(name, kind) for kind in ("ordinary", "awkward") for name in STATEMENTS]
CASES += [(name, "empty") for name in QUERIES]


def check(spark, name, kind, tables):
    with session_settings(spark, LARGE_DATA_CONF if kind == "awkward" else {}):
        if kind == "empty" and name in QUALITY_GATED_QUERIES:
            with pytest.raises(DataQualityError, match="no rows"):
                QUERIES[name](spark, tables)
        elif name in STATEMENTS:
            assert_matches_sql(QUERIES[name](spark, tables), tables, STATEMENTS[name])
        else:
            assert QUERIES[name](spark, tables).collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, small_tables, awkward_tables, tmp_path_factory):
    """Run the selected cases concurrently in separate sessions, since they mostly wait on tables this small."""
    empty_tables = write_tables(tmp_path_factory.mktemp("empty"))
    tables = {
        "ordinary": small_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, kind): pool.submit(check, spark.newSession(), name, kind, tables[kind])
        for name, kind in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
