"""Helpers for building small test tables and comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.sources.tables import SCHEMAS
from tillroll.specs import expand_sql

# Disable auto-broadcast joins and partition coalescing so small inputs get the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_STRING_PARSERS = {
    "date": date.fromisoformat,
    "decimal(18,4)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}

# Synthetic data with one malformed record. Of the 11 rows that parse, basic cleaning keeps 8 and strict cleaning keeps 6.
ORDERS_CSV = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,Red Mug ,2,12/1/2010 8:26,2.50,1,United Kingdom
1001,B2,Blue Jug,1,12/1/2010 8:26,5.00,1,United Kingdom
1002,A1,Red Mug,4,12/2/2010 9:00,2.50,2,Germany
1003,B2,Blue Jug,3,12/3/2010 10:15,5.00,2,France
C1004,A1,Red Mug,-1,12/4/2010 11:00,2.50,1,United Kingdom
1005,A1,Red Mug,1,12/4/2010 12:00,2.50,,Germany
1006,C3,,1,12/5/2010 13:00,1.00,3,USA
1007,D4,Free Card,1,12/5/2010 13:30,0.00,3,USA
1008,E5,"7"" Tin, £ Logo",2,12/6/2010 14:00,4.00,3,USA
1009,A1,Red Mug,0,12/7/2010 15:00,2.50,4,Spain
1010,A1,Red Mug,6,12/7/2010 16:00,2.50,4,Spain
1011,A1,Red Mug,six,12/7/2010 16:00,2.50,4,Spain
"""


def arrow_table(schema, rows):
    """Build an Arrow table from rows of Python values. Dates, timestamps and decimals may be passed as strings."""
    columns = {}
    for i, (name, data_type) in enumerate(
        field.split() for field in SCHEMAS.get(schema, schema).split(", ")
    ):
        parse = _STRING_PARSERS.get(data_type)
        values = [
            parse(row[i]) if parse and isinstance(row[i], str) else row[i]
            for row in rows
        ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def frame(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a raw table."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write every raw table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(f"{data_dir}/{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_csv(path, text=ORDERS_CSV):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("iso-8859-1"))
    return str(path)


def make_order_line(**overrides):
    """Build an ``order_lines`` row from default values and the given overrides."""
    defaults = {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-05-01 10:00",
        "unit_price": "2.50",
        "customer_id": 1,
        "country": "France",
        "source_file": "a.csv",
        "landed_at": "2024-05-02 03:00",
    }
    assert overrides.keys() <= defaults.keys()
    return tuple((defaults | overrides).values())


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the sorted rows."""
    return _sort_rows(_connect(data_dir).sql(expand_sql(query)).fetchall())


def assert_matches_sql(df, data_dir, query):
    relation = _connect(data_dir).sql(query)
    assert df.columns == relation.columns
    actual = collect_sorted_rows(df)
    expected = _sort_rows(relation.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _connect(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-13)
    return type(ours) is type(theirs) and ours == theirs


def _sort_rows(rows):
    def sort_key(value):
        return value is None, (
            float(f"{value:.11g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
