"""Basic and strict cleaning rules for order lines.

Basic cleaning drops guest order lines and returns. Strict cleaning also drops lines without a description or a
positive price. A line that passes strict cleaning is called a *sale* throughout the library.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.money import line_total


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_positive(column: str) -> Column:
    """Return true where the column is greater than zero. Null values evaluate to false rather than null."""
    return expr(f"`{column}` IS NOT NULL AND `{column}` > 0")


def is_basic_line() -> Column:
    """Return true for lines that pass basic cleaning."""
    return all_not_null("customer_id") & is_positive("quantity")


def is_sale() -> Column:
    """Return true for lines that pass strict cleaning."""
    return is_basic_line() & all_not_null("description") & is_positive("unit_price")


def clean_basic(lines_df: DataFrame) -> DataFrame:
    """Keep lines with a customer id and a positive quantity, including free items and those with no description."""
    return lines_df.filter(is_basic_line())


def clean_strict(lines_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep sales with no nulls in ``required_columns``, and add their exact ``total_price``."""
    return lines_df.filter(is_sale() & all_not_null(*required_columns)).withColumn(
        "total_price", line_total()
    )
