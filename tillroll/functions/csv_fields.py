"""Split CSV records into fields using strict quoting rules.

Double quotes may only wrap a whole field, and are escaped by doubling inside it. Spark's CSV reader parses
other quotes leniently; these expressions flag them, so that the record can be quarantined. The JVM patterns
use possessive quantifiers, so they take linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from tillroll.functions import ColumnOrName, as_column

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'

# The same grammar for Arrow's automaton-based regex engine, which needs no possessive quantifiers.
_TEXT = '(?:[^"]|"")*'
_WHOLE_FIELD = f'(?:"{_TEXT}"|[^",]*)'

# Lines of a multiline record: the opening line ends inside a quoted field, a continuation line both starts and
# ends inside one, and the closing line completes the field and its record.
OPENING_LINE = rf'\A(?:{_WHOLE_FIELD},)*"{_TEXT}\z'
CONTINUATION_LINE = rf'\A{_TEXT}(?:",(?:{_WHOLE_FIELD},)*"{_TEXT})?\z'
CLOSING_LINE = rf'\A{_TEXT}"(?:,{_WHOLE_FIELD})*\r?\z'

# Sentinel that replaces the delimiter commas during unquoting. It cannot occur in ISO-8859-1 text.
_FIELD_SEPARATOR = "\N{SYMBOL FOR UNIT SEPARATOR}"


def has_valid_quoting(record: ColumnOrName) -> Column:
    """Return whether every quote in a record opens a field, closes it or is doubled inside it."""
    return as_column(record).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(record: ColumnOrName) -> Column:
    """Split an ISO-8859-1 record into unquoted fields, or return null if its quoting is malformed."""
    text = as_column(record)
    delimited = regexp_replace(
        concat(lit(","), text),
        rf',(?:"({_QUOTED_CONTENT})"|([^",]*+))',
        f"{_FIELD_SEPARATOR}$1$2",
    )
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~text.contains('"'), split(text, ",")).when(
        has_valid_quoting(text), split(unquoted, _FIELD_SEPARATOR)
    )


def parse_field(field: Column) -> Column:
    """Return a field from :func:`split_fields`, or null if it is a null token."""
    null_tokens = expr(
        "array({})".format(", ".join(f"'{token}'" for token in NULL_TOKENS))
    )
    return when(~array_contains(null_tokens, field), field)
