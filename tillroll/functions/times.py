"""Column expressions for timestamps without a time zone.

Several of Spark's built-in functions convert a ``timestamp_ntz`` through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    hour,
    lit,
    month,
    regexp_replace,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
    when,
    year,
)

from tillroll.functions import ColumnOrName, as_column

# The two timestamp formats used in order files: M/d/yyyy H:mm and yyyy-MM-dd HH:mm:ss.
_SLASH_TIMESTAMP_PATTERN = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) (\d{1,2}:\d{2})\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid values."""
    text = as_column(column)
    normalized = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN),
        regexp_replace(text, _SLASH_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    )
    return normalized.try_cast("timestamp_ntz")


def format_micros(column: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = as_column(column).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))


def from_nanoseconds(column_name: str) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, rounding down to whole microseconds."""
    micros = expr(f"`{column_name}` DIV 1000 - IF(`{column_name}` % 1000 < 0, 1, 0)")
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(_EPOCH))


def time_bucket(column: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    since_epoch = (as_column(column) - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )
    return floor(since_epoch / seconds).cast("bigint")


def time_bucket_start(bucket: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return timestamp_add(
        "SECOND", as_column(bucket) * seconds, timestamp_ntz_literal(_EPOCH)
    )


def hour_start(column: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(column), to_date(column).cast("timestamp_ntz"))


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_date(column), "month")


def calendar_month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
