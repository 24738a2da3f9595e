"""Detect benchmark contamination in a corpus using spaced seeds (Ma et al., 2002), tolerating word substitutions.

A seed is the hash of a word window under a fixed mask that ignores some positions. The masks are chosen so that,
wherever the allowed substitutions fall, at least one mask ignores them all, so there are no false negatives. Corpus
seeds are joined to benchmark seeds, and each candidate window is then verified word by word.

The corpus is scanned once and is not shuffled: a Bloom filter of the benchmark seeds prunes it to candidate windows
during the scan. Matching ignores case, whitespace and punctuation.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    lit,
    size,
    struct,
)

from tillroll.llm.bloom import BloomFilter
from tillroll.llm.rows import KeyedRows
from tillroll.llm.words import (
    RaggedArray,
    to_list_array,
    tokenize_alphanumeric,
    hash_windows,
)
from tillroll.llm.workers import map_text_partitions, sanitize_text
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

_WINDOW_SCHEMA = "start long, words array<long>, seeds array<long>"


class OverlapRule(NamedTuple):
    """Match ``words`` consecutive words against a benchmark item, allowing up to ``substitutions`` mismatches."""

    words: int
    substitutions: int

    def seeds(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return one array per mask, holding the seed of the window at each start position.

        Window positions are assigned round-robin to ``substitutions + 2`` classes, so at least two classes contain
        no substitution. Each pair of classes forms a mask: for 13 and 2, ``##..##..##..#`` and five others.
        """
        num_classes = self.substitutions + 2
        class_hashes = [
            hash_windows(hashes, range(offset, self.words, num_classes))
            for offset in range(num_classes)
        ]
        return [left + right for left, right in combinations(class_hashes, 2)]


# Each item uses the longest rule that fits it. Items shorter than every rule are skipped, as they would match by chance.
OVERLAP_RULES = (OverlapRule(13, 2), OverlapRule(10, 1), OverlapRule(8, 0))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    overlaps: Sequence[OverlapRule] = OVERLAP_RULES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, leaving the columns unchanged."""
    rows = KeyedRows(docs)
    return rows.without(
        _find_matching_windows(rows, benchmark, overlaps).select("row").distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlaps: Sequence[OverlapRule] = OVERLAP_RULES,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for every row.

    ``n_windows`` counts the matching windows, which span ``first_word`` to ``end_word`` (exclusive). ``item_id`` is
    the item matched with the fewest ``substitutions``; ties go to the smallest id. For a clean document, all details
    except the count are null. ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts, and items
    shorter than every rule in ``overlaps``, never match. Rows with null or duplicate ids are evaluated independently.
    """
    rows = KeyedRows(docs.select("doc_id", "text"))
    match_stats = _find_matching_windows(rows, benchmark, overlaps).groupBy("row")
    match_stats = match_stats.agg(
        count("*").alias("n_windows"),
        F.min("start").alias("first_word"),
        F.max("end").alias("end_word"),
        F.min("closest").alias("closest"),
    )
    return (
        rows.select("doc_id")
        .join(match_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "n_windows IS NOT NULL AS contaminated",
            "coalesce(n_windows, 0) AS n_windows",
            "first_word",
            "end_word",
            "closest.item_id",
            "closest.substitutions",
        )
    )


def _find_matching_windows(
    rows: KeyedRows, benchmark: DataFrame, overlaps: Sequence[OverlapRule]
) -> DataFrame:
    """Return ``row``, ``start``, ``end`` and the ``closest`` item for each corpus window that matches the benchmark.

    Windows are deduplicated first, so each is joined and verified once, however many documents or items contain it.
    """
    overlaps = sorted(overlaps, reverse=True)
    if any(words < substitutions + 2 for words, substitutions in overlaps) or len(
        dict(overlaps)
    ) < len(overlaps):
        raise ValueError(
            "Overlaps must differ in length, and keep at least two words each"
        )
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    item_windows = map_text_partitions(
        items,
        partial(_extract_benchmark_windows, overlaps),
        f"item_id {items.dtypes[0][1]}, {_WINDOW_SCHEMA}",
    )
    seed_index = Lookup(
        item_windows.groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr("explode(seeds) AS seed", "item_id", "words AS item_words"),
        lengths=collect_set(size("item_words")),
    )
    active_rules = [
        rule for rule in overlaps if rule.words in seed_index.measured["lengths"]
    ]
    bloom_filter = benchmark.sparkSession.sparkContext.broadcast(
        BloomFilter.of(seed_index.frame, "seed", seed_index.rows)
    )
    texts = rows.select(sanitize_text().alias("text"))
    candidates = map_text_partitions(
        texts,
        partial(_extract_candidate_windows, active_rules, bloom_filter),
        f"row long, {_WINDOW_SCHEMA}",
    )
    candidates = materialize(
        candidates.selectExpr(
            "*", "xxhash64(words) AS window", "start + size(words) AS end"
        )
    )
    candidate_seeds = (
        candidates.select("window", "words", "seeds")
        .distinct()
        .withColumn("seed", explode("seeds"))
        .drop("seeds")
    )
    substitutions_sql = "size(filter(zip_with(words, item_words, (ours, theirs) -> ours <=> theirs), same -> NOT same))"
    max_substitutions = create_map(
        *(lit(value) for rule in overlaps for value in rule)
    )[size("words")]
    verified = (
        seed_index.attach(candidate_seeds, ["seed"], "inner")
        .withColumn("substitutions", expr(substitutions_sql))
        .filter(col("substitutions") <= max_substitutions)
        .groupBy("window")
        .agg(F.min(struct("substitutions", "item_id")).alias("closest"))
    )
    return Lookup(verified).attach(
        candidates.select("row", "start", "end", "window"), ["window"], "inner"
    )


def _extract_benchmark_windows(
    overlaps: list[OverlapRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = tokenize_alphanumeric(batch["text"]).hashes
        item_lengths = np.repeat(words.sizes, words.sizes)
        prev_rule_length = np.inf
        for rule in overlaps:
            starts = np.flatnonzero(
                (words.room() >= rule.words) & (item_lengths < prev_rule_length)
            )
            prev_rule_length = rule.words
            yield _build_window_batch(
                batch, words, rule, rule.seeds(words.values), starts
            )


def _extract_candidate_windows(
    overlaps: list[OverlapRule], seen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = tokenize_alphanumeric(batch["text"]).hashes
        for rule in overlaps:
            seeds = rule.seeds(words.values)
            starts = reduce(np.union1d, map(seen.value.find, seeds))
            if len(starts):
                yield _build_window_batch(
                    batch,
                    words,
                    rule,
                    seeds,
                    starts[words.room()[starts] >= rule.words],
                )


def _build_window_batch(
    batch: pa.RecordBatch,
    words: RaggedArray,
    rule: OverlapRule,
    seeds: list[np.ndarray],
    starts: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            batch.schema.names[0]: batch.column(0).take(row_indices),
            "start": starts - words.offsets[row_indices],
            "words": to_list_array(
                words.values[starts[:, None] + np.arange(rule.words)]
            ),
            "seeds": to_list_array(np.column_stack([seed[starts] for seed in seeds])),
        }
    )
