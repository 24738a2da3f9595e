"""Assign unique row keys so that results computed on narrow tables can be joined back to full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillroll.functions.keys import row_hash
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sort_with_tiebreaker(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort into balanced range partitions, breaking ties by row hash. Identical rows may span several partitions."""
    tiebreaker_col = unique_column_name(df, "tie")
    return (
        df.withColumn(tiebreaker_col, struct(row_hash(df), spark_partition_id()))
        .orderBy(*sort_cols, tiebreaker_col)
        .drop(tiebreaker_col)
    )


class KeyedRows:
    """Documents with a unique numeric key ``row`` that increases with ``doc_id``, null ids last.

    ``doc_id`` is used directly if a single scan shows it is a unique key. Otherwise a surrogate key is generated in
    a materialized copy, so that rows with null or duplicate ids are still evaluated individually.
    """

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        self.by_id: bool = docs.select("doc_id").dtypes[0][
            1
        ] == "bigint" and _is_unique_key(docs, "doc_id")
        self._row = unique_column_name(docs, "row")
        if self.by_id:
            self._frame = docs.withColumn(self._row, col("doc_id"))
        else:
            sorted_df = sort_with_tiebreaker(docs, asc_nulls_last("doc_id"))
            self._frame = materialize(
                sorted_df.withColumn(self._row, monotonically_increasing_id())
            )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``row`` and the given columns."""
        return self._frame.select(col(self._row).alias("row"), *columns)

    def without(self, excluded_rows: DataFrame) -> DataFrame:
        """Return the documents whose ``row`` is not in ``excluded_rows``, preserving all columns."""
        return self._with_own_names(
            Lookup(excluded_rows.select("row")).remove_from(
                self._with_plain_names(), ["row"]
            )
        )

    def repeated(self, counts: DataFrame) -> DataFrame:
        """Replicate each document by the ``copies`` value for its ``row``, preserving all columns."""
        joined_df = self._with_plain_names().join(
            counts.filter("copies > 0").select("row", "copies"), "row"
        )
        return self._with_own_names(
            joined_df.withColumn("copies", expr("explode(sequence(1, copies))")).drop(
                "copies"
            )
        )

    def _with_plain_names(self) -> DataFrame:
        return self._frame.toDF(
            *(f"column_{index}" for index in range(len(self._names))), "row"
        )

    def _with_own_names(self, df: DataFrame) -> DataFrame:
        return df.drop("row").toDF(*self._names)


def _is_unique_key(df: DataFrame, column: str) -> bool:
    return df.agg(count("*") == count_distinct(column)).first()[0]
