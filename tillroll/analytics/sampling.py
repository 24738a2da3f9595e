"""Customer-level sampling for development datasets, preserving each sampled customer's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tillroll.sinks.parquet import replace_parquet

_HASH_BUCKETS = 1_000_000


def write_customer_sample(
    lines: DataFrame, output_path: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Overwrite ``output_path`` with all order lines, unchanged, for about ``fraction`` of non-null customer IDs.

    The hash bucket depends only on the customer ID and seed, so sampling is deterministic across runs and
    tables, and a smaller sample is a subset of a larger one.
    """
    bucket = pmod(xxhash64("customer_id", lit(seed)), _HASH_BUCKETS)
    return replace_parquet(
        lines.filter("customer_id IS NOT NULL").filter(
            bucket < fraction * _HASH_BUCKETS
        ),
        output_path,
    )


def describe_sample(sample: DataFrame) -> DataFrame:
    """Return the line count and the first and last invoice timestamps per sampled customer."""
    return sample.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
    )
