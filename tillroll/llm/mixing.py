"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, the running sum of expected copies, shifted by one random offset, gives each document an interval.
A document is emitted once for every integer in its interval, so its copy count is its expectation rounded up or
down. Documents are ordered by size, which keeps the sampled word count within one document's length of the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.rows import KeyedRows
from tillroll.llm.words import WORD_PATTERN
from tillroll.llm.workers import sanitize_text
from tillroll.operators.joins import Lookup
from tillroll.operators.scans import add_running_sums
from tillroll.workspace import materialize_with_metrics

# Sum expected copies as decimals so that results do not depend on partitioning.
_DECIMAL_TYPE = "decimal(22, 12)"


@dataclass(frozen=True)
class Budget:
    """Word budget for a mix: ``scale`` times the corpus word count, with each source capped at ``max_epochs``."""

    scale: float = 1.0
    max_epochs: float = 2.0


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Replicate each document by its copy count from :func:`plan_mix`, preserving all columns."""
    rows = KeyedRows(docs)
    return rows.repeated(_build_mix_plan(rows, weights, budget, seed))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each row.

    ``weights`` holds a ``weight`` per ``source``, with null treated as a separate source. The budget is allocated
    by weight, and any share that a source cannot fill is redistributed. A source with no words or no positive
    weight gets no allocation. Rows with null or duplicate ids are sampled individually. The plan is deterministic
    for the same rows and seed.
    """
    return _build_mix_plan(
        KeyedRows(docs.select("doc_id", "source", "text")), weights, budget, seed
    ).drop("row")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked_sources = add_running_sums(
        sources, [], [isnull("source"), "source"], place=lit(1)
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def _build_mix_plan(
    rows: KeyedRows, weights: DataFrame, budget: Budget, seed: int
) -> DataFrame:
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes, metrics = materialize_with_metrics(
        rows.select("doc_id", "source", word_count.alias("size")), words=F.sum("size")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        source_sizes, weights, budget.scale * (metrics["words"] or 0), budget.max_epochs
    )
    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(
        _DECIMAL_TYPE
    )
    cumulative_df = add_running_sums(
        Lookup(targets)
        .attach(doc_sizes, ["source"], nulls_match=True)
        .withColumn("expected", expected_copies),
        ["source"],
        ["size", xxhash64("doc_id", lit(seed)), "row"],
        reached="expected",
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    interval_end = col("reached") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("long")
    return cumulative_df.select(
        "row",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets ``min(level * weight, cap)`` words.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming that only the
    preceding sources are saturated. Incorrect candidates are always too low, so the true level is the maximum.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(col("source").alias("weighed"))
        .agg(F.sum("weight").alias("weight"))
    )
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs))
    weighted_sources = sources.join(source_weights, expr("source <=> weighed"), "left")
    weighted_sources = weighted_sources.select(
        *sources.columns, col("weight").cast("double"), cap.alias("cap")
    )
    cumulative_df = add_running_sums(
        weighted_sources,
        [],
        [expr("cap / weight"), "source"],
        caps="cap",
        weights="weight",
    )
    candidate_level = (word_budget - expr("caps - cap")) / expr(
        "greatest(weights_total - weights, 0) + weight"
    )
    level = cumulative_df.agg(F.max(candidate_level)).first()[0] or 0.0
    return cumulative_df.select(
        *sources.columns, least("cap", level * zeroifnull("weight")).alias("target")
    )
