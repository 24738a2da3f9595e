"""Table-level and column-level data profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, length, lit, posexplode

from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import strip_space
from tillroll.operators.cleaning import all_not_null


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, number of rows containing nulls, column count and column names."""
    summary_dfs = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(~all_not_null(*df.columns)).alias("incomplete_rows"),
            lit(len(df.columns)).alias("column_count"),
            lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank counts and min/max lengths for strings.

    All columns are profiled in one scan: the input is unpivoted into one value column per data type,
    and identical values are partially aggregated before the shuffle.
    """
    dtypes = sorted({"string", *(dtype for _, dtype in df.dtypes)})
    value_cols = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}
    counts_df = (
        _unpivot_columns(df, value_cols)
        .groupBy("at", *value_cols.values())
        .agg(count("*").alias("cells"))
    )
    string_col = value_cols["string"]
    is_null = expr(
        " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    )
    profiles_df = counts_df.groupBy("at").agg(
        F.sum("cells").alias("row_count"),
        sum_or_zero("cells", is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        sum_or_zero("cells", strip_space(string_col) == "").alias("blank_count"),
        F.min(length(string_col)).alias("min_length"),
        F.max(length(string_col)).alias("max_length"),
    )
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit([list(column) for column in df.dtypes])).alias("at", "column")
    )
    return columns_df.join(profiles_df, "at", "left").selectExpr(
        "column[0] AS column_name",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        "IF(column[1] = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "min_length",
        "max_length",
    )


def _unpivot_columns(df: DataFrame, value_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per cell, with the column index in ``at`` and the value in the column for its data type."""
    stack_args = []
    for index, (name, source_dtype) in enumerate(df.dtypes):
        stack_args.append(str(index))
        stack_args += [
            f"`{name}`" if dtype == source_dtype else f"CAST(NULL AS {dtype})"
            for dtype in value_cols
        ]
    return df.selectExpr(f"stack({len(df.columns)}, {', '.join(stack_args)})").toDF(
        "at", *value_cols.values()
    )
