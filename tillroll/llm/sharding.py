"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored by hashing its id with the record's key, and the highest score wins. Adding a shard therefore
moves records only to that shard, and removing one moves only its records. Scoring by ``weight / -log(u)``, where
``u`` is a uniform hash, makes each shard's share proportional to its weight (Schindelhauer and Schomaker, 2005).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.llm.rows import sort_with_tiebreaker, unique_column_name
from tillroll.workspace import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def rendezvous_shard(key: ColumnOrName, shards: int | Sequence[float]) -> Column:
    """Return the shard for a key. ``shards`` is a count of equal shards or one weight per shard (0 disables it).

    Keys are cast to strings before hashing, so their type does not matter. All null keys go to the same shard.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or min(weights) < 0:
        raise ValueError("Shard weights must not be negative, and one must be positive")
    string_key = as_column(key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(string_key, shard), 12) + 0.5) / 2.0**52
        return struct((weight / -log(uniform)).alias("draw"), shard.alias("shard"))

    return array_max(transform(lit(weights), score_shard))["shard"]


def assign_shards(
    records: DataFrame, shards: int | Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the record's contiguous, zero-based position within its shard.

    Slots are ordered by a hash of the key, so each shard has a deterministic pseudorandom order. Rows with the same
    key, including null, get adjacent slots. Rows are sorted once into balanced range partitions and returned in
    that order. A shard may span any number of partitions.
    """
    sharded_df = records.drop("shard", "slot").withColumn(
        "shard", rendezvous_shard(key, shards)
    )
    sorted_df = sort_with_tiebreaker(
        sharded_df, col("shard"), xxhash64(col(key).cast("string"))
    )
    materialized_df = materialize(
        sorted_df.withColumn("slot", monotonically_increasing_id())
    )
    segment_col = unique_column_name(materialized_df, "piece")
    offset_col = unique_column_name(materialized_df, "shift")
    segment_key = struct("shard", shiftright("slot", _ROW_BITS).alias("range"))
    segments = materialized_df.groupBy(segment_key.alias(segment_col)).agg(
        count("*").alias("rows"), F.min("slot").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(col(segment_col)["shard"]).orderBy(segment_col)
    ) - col("rows")
    # Small enough to broadcast: rows are sorted by shard, so there are fewer segments than shards plus partitions.
    offsets = broadcast(
        segments.select(segment_col, (preceding_rows - col("first")).alias(offset_col))
    )
    numbered_df = materialized_df.join(
        offsets, segment_key == col(segment_col)
    ).withColumn("slot", col("slot") + col(offset_col))
    return numbered_df.drop(segment_col, offset_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, with one ``shard=<n>`` partition per shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
