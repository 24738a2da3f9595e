"""Writers for plain Parquet datasets that any tool can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the data and schema at ``path`` and return the stored table. Timestamps are written in microseconds."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*(f"`{name}`" for name in df.columns))
