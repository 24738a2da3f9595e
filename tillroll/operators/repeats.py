"""Deduplication in the same shuffle that clusters rows for a table partitioned by day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillroll.operators.ranking import keep_best_row
from tillroll.operators.skew import PARTS_PER_TASK, get_shuffle_partitions
from tillroll.workspace import materialize_with_metrics

# Every task writes its own files, so a minimum task size avoids producing many small files.
_FEWEST_ROWS_PER_TASK = 100_000


def deduplicate_by_day(
    df: DataFrame, day: str, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per day and key in the given order. Each partition holds a range of days or part of one.

    Rows are first counted per day and per key hash bucket. The daily counts balance the partitions, however large
    a day is. An oversized bucket indicates a hot key, so its exact duplicates are dropped before the shuffle.
    """
    num_buckets = _part_count(df.sparkSession)
    key_hash = xxhash64(*keys)
    bucket = pmod(key_hash, lit(num_buckets))
    is_day_count = isnull("_bucket")
    grouped = df.withColumn("_bucket", bucket).groupingSets(
        [[day], ["_bucket"]], day, "_bucket"
    )
    counts, metrics = materialize_with_metrics(
        grouped.agg(count("*").alias("_rows")),
        rows=F.sum(when(is_day_count, col("_rows"))),
        fullest_bucket=F.max(when(~is_day_count, col("_rows"))),
    )
    if not metrics["rows"]:
        return df
    rows_per_task = max(math.ceil(metrics["rows"] / num_buckets), _FEWEST_ROWS_PER_TASK)

    if metrics["fullest_bucket"] > 2 * rows_per_task:
        skewed_buckets = counts.filter(
            ~is_day_count & (col("_rows") > 2 * rows_per_task)
        ).collect()
        is_hot = bucket.isin([row["_bucket"] for row in skewed_buckets])
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())

    # Split the sorted days into equal partitions by cumulative row count. A key's hash is its offset within its day.
    day_offset = F.sum("_rows").over(Window.orderBy(day)) - col("_rows")
    day_ranges = counts.filter(is_day_count).select(
        col(day).alias("_day"), "_rows", day_offset.alias("_earlier")
    )
    partition_id = (
        ((col("_earlier") + pmod(key_hash, "_rows")) / rows_per_task)
        .cast("int")
        .alias("_task")
    )
    assigned = df.join(broadcast(day_ranges), col(day).eqNullSafe(col("_day"))).select(
        *df.columns, partition_id
    )
    partitioned = assigned.repartitionById(
        math.ceil(metrics["rows"] / rows_per_task), "_task"
    )
    return keep_best_row(partitioned, [day, "_task", *keys], order_by).drop("_task")


def _part_count(spark: SparkSession) -> int:
    """Scale up the session's shuffle partition count without crossing the bypass merge threshold.

    Above that threshold, Spark buffers shuffle rows in memory.
    """
    partitions = get_shuffle_partitions(spark)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return (
        min(PARTS_PER_TASK * partitions, bypass_threshold)
        if partitions <= bypass_threshold
        else PARTS_PER_TASK * partitions
    )
