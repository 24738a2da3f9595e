"""Hash keys for data mart rows and history table versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, xxhash64

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.times import format_micros

# Placeholder for nulls in a surrogate key. Keys already stored in warehouses depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the column values joined by hyphens."""
    parts = [
        coalesce(as_column(column).cast("string"), lit(NULL_KEY_PART))
        for column in columns
    ]
    return md5(concat_ws("-", *parts))


def version_id(key: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """Return the MD5 hex digest of a key and its ``valid_from`` timestamp, joined by a pipe."""
    return md5(concat_ws("|", as_column(key).cast("string"), format_micros(valid_from)))


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of a row's values and null flags. Supports any column names and types."""
    columns = [col(f"`{name.replace('`', '``')}`") for name in df.columns]
    # Maps and variants cannot be hashed directly.
    values = [
        column.cast("string") if "map<" in dtype or "variant" in dtype else column
        for column, (_, dtype) in zip(columns, df.dtypes)
    ]
    return xxhash64(*(column.isNull() for column in columns), *values)
