"""Exact money arithmetic.

Amounts stay decimals in every sum and stored table, so a total never depends on how its rows were
partitioned. They are cast to doubles only for reporting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when
from pyspark.sql.types import DecimalType

from tillroll.functions import ColumnOrName, as_column


def line_total() -> Column:
    """Return quantity times unit price, unrounded, or null if either is null."""
    return expr("quantity * unit_price")


def round_money(column: ColumnOrName) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(column, 2)


def sum_or_zero(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the rows matching an optional condition, returning 0 instead of null if there are no values."""
    values = column if where is None else when(where, as_column(column))
    return coalesce(F.sum(values), lit(0))


def rounded_mean(column: ColumnOrName) -> Column:
    """Return the exact mean of integers or two-decimal amounts, rounded to two decimal places.

    ``round(avg(x), 2)`` rounds twice, which can round a large group's mean up when it is just below a midpoint.
    Truncating the quotient to three decimal places first avoids this double-rounding error.
    """
    thousandths = (F.sum(as_column(column).cast("decimal(34,2)")) * 1000).cast(
        "decimal(38,0)"
    )
    count = nullif(F.count(column), lit(0))
    return round_money((thousandths - thousandths % count) / count / 1000)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the output type for reported results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
