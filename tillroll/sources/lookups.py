"""Manually maintained lookup table of each country's market tier and world region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillroll.sources.csv_files import is_parquet_input, read_csv
from tillroll.sources.tables import SCHEMAS

# The (country, tier, world_region) rows used when a job does not specify a lookup table.
DEFAULT_COUNTRY_TIERS = (
    ("United Kingdom", "Premium", "Europe"),
    ("Germany", "High", "Europe"),
    ("France", "High", "Europe"),
    ("Australia", "High", "APAC"),
    ("Japan", "Medium", "APAC"),
    ("USA", "Premium", "Americas"),
    ("Singapore", "High", "APAC"),
)


def read_country_tiers(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the lookup from Parquet or a UTF-8 CSV file with a header. Return the defaults if ``path`` is None."""
    schema = SCHEMAS["country_tiers"]
    if path is None:
        rows = array(*(struct(*map(lit, row)) for row in DEFAULT_COUNTRY_TIERS))
        return spark.range(1).select(inline(rows.cast(f"array<struct<{schema}>>")))
    if is_parquet_input(spark, path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema, encoding="UTF-8")
