"""Find the remaining candidate pairs in a family of similar documents that is too large for one task.

Most of the family is already connected at this stage. Components larger than a block are its *cores*, and all other
members are *outliers*. Pairs are pruned with two exact lower bounds on the distance between documents, defined as
the size of the symmetric difference of their shingle sets:

* The distance between a document outside a core and one inside is at least the difference of their distances to the
  core's pivot, its most central member. This separates versions of a text that each have many duplicates.
* The distance between two outliers is at least the number of shingles unique to either. This separates pages
  generated from the same template.

Each bound is a sum with one term per document, and so is the maximum distance that the threshold allows. A document's
*excess* is its bound term minus its allowance, and a pair can match only if its excesses sum to zero or less. Once
sorted by excess, a document's candidates, if any, are in the first few blocks of the opposite side.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, size, when

from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.workers import apply_text_udf
from tillroll.operators.joins import Lookup
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.workspace import materialize, release

_MIN_BLOCK_BYTES = 1 << 17

# Side s is compared with side -s: core members with documents outside the core, and outliers with each other.
_INSIDE, _STRAYS, _OUTSIDE = -1, 0, 1

_MEMBER_COLUMNS = ("family", "row", "node", "load", "size")
_STEP_KEYS = ("family", "core", "side", "excess")


def choose_block_size(target_bytes: float, max_block_bytes: int) -> int:
    """Clamp the size that keeps all tasks busy, so a block justifies the task overhead but still fits in a task."""
    return min(max(math.ceil(target_bytes), _MIN_BLOCK_BYTES), max_block_bytes)


def build_remaining_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    max_block_bytes: int,
) -> DataFrame:
    """Assign members to tiles (block pairs) so that each similar pair in a family shares a tile or a component.

    ``members`` has ``family``, ``row``, ``node`` (the component), ``load`` and ``centrality``. ``texts`` has each
    row's ``text``. Returns ``tile``, ``row``, ``node`` and ``probes``, which flags rows on the tile's probe side.
    """
    members = materialize(members)
    families = members.groupBy("family").agg(
        F.sum("load").alias("load"), expr("min(node) != max(node) AS divided")
    )
    disconnected = Lookup(families.filter("divided"), load=F.sum("load"))
    if not disconnected.rows:
        return members.filter("false").selectExpr(
            "'' AS tile", "true AS probes", "row", "node"
        )
    block_size = choose_block_size(
        disconnected.measured["load"]
        / math.sqrt(2 * get_shuffle_partitions(texts.sparkSession)),
        max_block_bytes,
    )
    members = _with_pivots(
        disconnected.select("family").attach(members, ["family"], "semi"), block_size
    )
    shingles = apply_text_udf(
        texts.sparkSession, partial(_build_shingle_lists, similarity), "array<long>"
    )
    shingle_sets = (
        Lookup(members)
        .attach(texts.select("row", "text"), ["row"], "inner")
        .withColumn("shingles", shingles)
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("size", size("shingles").cast("long")).select(
            *_MEMBER_COLUMNS, "pivot", "shingles"
        )
    )
    numerator, denominator = similarity.tolerance
    bounds = _compute_core_bounds(shingle_sets).unionByName(
        _compute_outlier_bounds(shingle_sets, similarity)
    )
    bounds = materialize(
        bounds.withColumn(
            "excess",
            expr(f"apart - (size * {numerator} + {denominator - 1}) DIV {denominator}"),
        )
    )
    release(shingle_sets)
    return _assign_tiles(bounds, block_size)


def _with_pivots(members: DataFrame, block_size: int) -> DataFrame:
    """Add ``pivot``: the most central row of a member's core, or null for an outlier."""
    components = members.groupBy("family", "node").agg(
        F.sum("load").alias("load"),
        expr("max_by(row, struct(centrality, row)) AS pivot"),
    )
    return Lookup(components.filter(col("load") > block_size).drop("load")).attach(
        members, ["family", "node"]
    )


def _compute_core_bounds(shingle_sets: DataFrame) -> DataFrame:
    """Compute triangle inequality terms for comparing each core's members with the outliers and all later cores."""
    pivots = Lookup(
        shingle_sets.filter("row = pivot").selectExpr(
            "family", "node AS core", "shingles AS central"
        )
    )
    pivot_distance = expr(
        "size + size(central) - 2 * size(array_intersect(shingles, central))"
    )
    return (
        pivots.attach(
            shingle_sets,
            ["family"],
            "inner",
            condition=expr("pivot IS NULL OR node >= core"),
        )
        .withColumn(
            "side", when(col("node") == col("core"), _INSIDE).otherwise(_OUTSIDE)
        )
        .select(
            *_MEMBER_COLUMNS,
            "core",
            "side",
            (col("side") * pivot_distance).alias("apart"),
        )
    )


def _compute_outlier_bounds(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each outlier's shingles that no other outlier has, and drop outliers with too many to match any other."""
    outliers = shingle_sets.filter("pivot IS NULL")
    unique_counts = (
        outliers.select("family", "row", explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("family", "row")
        .count()
    )
    return (
        outliers.join(unique_counts, ["family", "row"], "left")
        .selectExpr(
            *_MEMBER_COLUMNS,
            "family AS core",
            f"{_STRAYS} AS side",
            "zeroifnull(count) AS apart",
        )
        .filter(similarity.allows(col("apart"), expr("2 * size - apart")))
    )


def _assign_tiles(bounds: DataFrame, block_size: int) -> DataFrame:
    """Split each side into blocks by ascending excess, and replicate each member to one tile per candidate block.

    Members with equal excess form a step and are distributed by hash across its range. The window function runs only
    over steps, whose count scales with the length of the longest text rather than the size of the family.
    """
    steps = bounds.groupBy(*_STEP_KEYS).agg(F.sum("load").alias("stretch"))
    # Mirror each step onto the opposite side, where the running total gives the load of its candidates.
    excess_window = Window.partitionBy("family", "core", expr("side * sign")).orderBy(
        expr("excess * sign")
    )
    steps = (
        steps.withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "total", F.sum(expr("IF(sign = 1, stretch, 0)")).over(excess_window)
        )
        .groupBy(*_STEP_KEYS, "stretch")
        .agg(
            expr("max_by(total, sign) - stretch AS start"),
            expr("min_by(total, sign) AS reach"),
        )
    )
    return (
        Lookup(steps.filter("reach > 0"))
        .attach(bounds, _STEP_KEYS, "inner")
        .withColumn(
            "block",
            expr(
                f"3 * ((start + pmod(xxhash64(row), stretch)) DIV {block_size}) + side"
            ),
        )
        .withColumn(
            "other",
            expr(
                f"explode(sequence(-side, 3 * ((reach - 1) DIV {block_size}) - side, 3))"
            ),
        )
        .selectExpr(
            "concat_ws(' ', family, core, least(block, other), greatest(block, other)) AS tile",
            "block <= other AS probes",
            "row",
            "node",
        )
    )


def _build_shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = similarity.shingle_sets(texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))
