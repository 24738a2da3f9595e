"""Text normalization and decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    decode,
    lit,
    lpad,
    regexp_extract_all,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from tillroll.functions import ColumnOrName, as_column

# Every character with Unicode's White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokenizes text into escape sequences, lone backslashes and runs without a backslash. Surrogates are not decoded.
_ESCAPE_TOKEN = (
    r"\\[\\nt]|\\x\p{XDigit}{2}|\\u(?![dD][89a-fA-F])\p{XDigit}{4}|\\|[^\\]++"
)


def strip_space(column: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(column, lit(WHITE_SPACE))


def clean_text(column: ColumnOrName) -> Column:
    """Normalize manually entered names for comparison by trimming and uppercasing. Nulls are preserved."""
    return upper(strip_space(column))


def decode_escapes(column: ColumnOrName) -> Column:
    r"""Decode ``\\``, ``\n``, ``\t``, ``\xHH`` and ``\uHHHH`` once, left to right, preserving other backslashes."""
    text = as_column(column)
    tokens = regexp_extract_all(text, lit(_ESCAPE_TOKEN), 0)
    return when(
        text.contains("\\"), array_join(transform(tokens, _decode_token), "")
    ).otherwise(text)


def _decode_token(token: Column) -> Column:
    code_point = unhex(lpad(substring(token, 3, 4), 4, "0"))
    return (
        when(token == r"\\", "\\")
        .when(token == r"\n", "\n")
        .when(token == r"\t", "\t")
        .when(token.rlike(r"^\\[xu]"), decode(code_point, "UTF-16BE"))
        .otherwise(token)
    )
