"""Data skew handling: hot key detection, salting and repartitioning."""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillroll.functions.keys import row_hash

SALT_COLUMN = "_salt"

# A hot key is split into salt buckets, each about a quarter the size of an average task.
PARTS_PER_TASK = 4

# This many counters estimate a key's frequency to within half a bucket. Spark allows at most one million.
_COUNTERS_PER_PART = 8
_MIN_COUNTERS = 1000
_MAX_COUNTERS = 1_000_000

# Sketches are merged in this many groups first, so that no task has to read one from every input split.
_MERGE_GROUPS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows before a fan-out. The explicit partition count stops Spark from coalescing small inputs."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a scan before expensive per-row work, but only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < cores else df


def find_heavy_hitters(
    df: DataFrame, value: Column, n: int, num_counters: int, weight: str | None = None
) -> DataFrame:
    """Return the ``n`` most frequent values, each with its count ``estimate`` and the exact ``total`` row count.

    Uses one pass and ``num_counters`` counters per task. The estimation error is less than ``4 / num_counters``
    of the total. If ``weight`` names a column of pre-aggregated row counts, those counts are summed exactly.
    """
    if weight:
        counter = struct(value.alias("item"), col(weight).alias("count"))
        sketches = df.select(
            col(weight).alias("rows"), array(counter).alias("counters")
        )
    else:
        sketches = df.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
            F.count("*").alias("rows"),
            call_function(
                "approx_top_k", value, lit(num_counters), lit(num_counters)
            ).alias("counters"),
        )
    # Include the total as an extra counter so that the input is read only once.
    total_counter = (
        f"struct(CAST(NULL AS {df.select(value).dtypes[0][1]}) AS item, rows AS count)"
    )
    significant_counters = (
        f"filter(counters, counter -> counter.count >= 4 * rows / {num_counters})"
    )
    merged = (
        sketches.selectExpr(
            f"posexplode(array_prepend({significant_counters}, {total_counter}))"
        )
        .groupBy(expr("pos = 0 AS is_total"), col("col.item").alias("value"))
        .agg(F.sum("col.count").alias("estimate"))
        .orderBy(desc("is_total"), desc("estimate"), "value")
        .limit(n + 1)
    )
    with_total = merged.selectExpr(
        "*", "max(IF(is_total, estimate, 0)) OVER () AS total"
    )
    return with_total.filter("NOT is_total").drop("is_total")


class KeySalter:
    """Salts the keys that are too frequent for one salt bucket, giving each as many buckets as it needs.

    Hot keys are detected on first use, in one pass, and embedded as literals on both sides of a join, so the sides
    stay consistent across retries. Their number never exceeds the total bucket count, ``PARTS_PER_TASK`` per task.
    ``facts`` may also be pre-aggregated, with the row count per key in the ``weight`` column.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self._facts = facts
        self._weight = weight
        # Equal values of different types hash differently, so cast lookup keys to the fact table's types.
        cast_keys = ", ".join(
            f"try_cast(`{name}` AS {dtype})"
            for name, dtype in facts.select(*keys).dtypes
        )
        self._key_hash = f"xxhash64({cast_keys})"

    def split(self, facts: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, distributing each key's rows, including duplicates, across its salt buckets.

        Hot key rows are first sorted within their partition to make the salt deterministic. A retried task may
        receive them in a different order, and would otherwise salt them differently, losing or duplicating rows.
        """
        zero_salted = facts.withColumn(SALT_COLUMN, lit(0).cast("long"))
        if not self._parts:
            return zero_salted
        is_hot = expr(self._is_among(self._parts))
        sorted_hot_rows = facts.filter(is_hot).sortWithinPartitions(row_hash(facts))
        salted = sorted_hot_rows.withColumn(
            SALT_COLUMN,
            pmod(xxhash64(monotonically_increasing_id()), self._part_count()),
        )
        return zero_salted.filter(~is_hot).union(salted)

    def split_by(self, facts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Salt like :meth:`split`, but in one scan and without a sort. Rows equal in ``columns`` stay together."""
        return facts.withColumn(
            SALT_COLUMN, pmod(xxhash64(*columns), self._part_count())
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._part_count() - 1))
        )

    @cached_property
    def _parts(self) -> dict[int, int]:
        total_buckets = PARTS_PER_TASK * get_shuffle_partitions(
            self._facts.sparkSession
        )
        num_counters = min(
            max(_COUNTERS_PER_PART * total_buckets, _MIN_COUNTERS), _MAX_COUNTERS
        )
        heavy_hitters = find_heavy_hitters(
            self._facts, expr(self._key_hash), total_buckets, num_counters, self._weight
        ).collect()
        bucket_counts = {
            row.value: min(
                math.ceil(total_buckets * row.estimate / row.total), row.estimate
            )
            for row in heavy_hitters
        }
        return {key: count for key, count in bucket_counts.items() if count > 1}

    def _part_count(self) -> Column:
        """Return the number of salt buckets for each row's key.

        Keys are grouped into one ``IN`` list per count, because Spark searches those by hash but map literals linearly.
        """
        keys_by_count = groupby(
            sorted(self._parts, key=self._parts.get), self._parts.get
        )
        count_exprs = [
            f"IF({self._is_among(keys)}, {count}L, NULL), "
            for count, keys in keys_by_count
        ]
        return expr(f"coalesce({''.join(count_exprs)}1L)")

    def _is_among(self, keys: Iterable[int]) -> str:
        return f"{self._key_hash} IN ({', '.join(f'{key}L' for key in keys)})"


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = 100_000
) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, replacing that value with a 1-based copy number.

    Input rows should be distinct. Large counts are split across tasks before they are exploded.
    """
    chunks = df.withColumn(
        "_first", expr(f"explode(sequence(1L, `{count_col}`, {rows_per_task}L))")
    )
    copy_numbers = expr(
        f"explode(sequence(_first, least(`{count_col}`, _first + {rows_per_task - 1})))"
    )
    return (
        repartition_by_keys(chunks, *chunks.columns)
        .withColumn(count_col, copy_numbers)
        .drop("_first")
    )
