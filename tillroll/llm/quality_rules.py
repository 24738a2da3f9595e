"""Quality rules with cutoffs calibrated to bound the false rejection rate per stratum (Angelopoulos et al., 2021).

The rules tighten together over a fixed grid of strictness levels. For each stratum and level, an exact binomial test
on the labelled good documents checks the null hypothesis that the false rejection rate is too high. The levels are
nested, so fixed-sequence testing applies and needs no correction; a Bonferroni correction is applied across strata.
The guarantee holds for all passing levels simultaneously, so each stratum uses the one that classifies its labelled
documents most accurately.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.distributions import binomial_p_value, let
from tillroll.llm.labels import aggregate_labels_by_document
from tillroll.llm.words import WORD_PATTERN
from tillroll.llm.workers import sanitize_text
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

REPEAT_WINDOW = 5

# Base rules, applied at every level: reject texts with fewer than 10 words or over 20% of words in repeated n-grams.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Rule(NamedTuple):
    """Rejects a text if ``count / per`` exceeds a cutoff that decreases geometrically from ``lenient`` to ``strict``."""

    count: str
    per: str
    lenient: float
    strict: float


RULES = {
    "symbols": Rule("n_symbols", "n_words", 1.0, 0.02),
    "capitals": Rule("n_capitals", "word_chars", 0.9, 0.1),
    "digits": Rule("n_digits", "word_chars", 0.9, 0.2),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.9, 0.2),
    "word_length": Rule("word_chars", "n_words", 40.0, 10.0),
}


@dataclass(frozen=True)
class RiskControl:
    """Bounds the false rejection rate of all strata by ``max_false_rejection``, with probability ``confidence``.

    The bound covers good documents that pass the base rules, and assumes the labelled documents are a random sample.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    levels: int = 16
    rules: Mapping[str, Rule] = field(default_factory=RULES.copy)

    def cutoffs(self, level: Column) -> dict[str, Column]:
        """Return each rule's cutoff at ``level``, which ranges from 1 (most lenient) to ``levels``."""
        strictness = (level - 1) / max(self.levels - 1, 1)
        return {
            name: rule.lenient * F.pow(rule.strict / rule.lenient, strictness)
            for name, rule in self.rules.items()
        }

    def rejects(self, level: Column) -> Column:
        """Return whether a row's metrics violate any rule at ``level``. A null level rejects nothing."""
        cutoffs = self.cutoffs(level)
        violations = [
            col(rule.count) > cutoffs[name] * col(rule.per)
            for name, rule in self.rules.items()
        ]
        return greatest(*violations, lit(False))


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, text metrics, ``base_failed``, the stratum's ``level`` and ``kept`` per row.

    Null is treated as a separate stratum. A stratum with too few labels to validate any level gets a null level, so
    only the base rules apply. Null or empty texts fail the base rules. Duplicate rows are evaluated individually.
    """
    metrics_df = materialize(
        compute_text_metrics(docs, "doc_id", col(stratum).alias("stratum"))
    )
    levels = Lookup(
        calibrate(metrics_df, labels, label, control).select("stratum", "level")
    )
    passes_rules = ~col("base_failed") & ~control.rejects(col("level"))
    return levels.attach(metrics_df, ["stratum"], nulls_match=True).withColumn(
        "kept", passes_rules
    )


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the best ``level``, its ``cutoffs``, label counts and ``p_value`` per ``stratum`` with a valid level.

    Each labelled document counts once in its stratum, and is considered good unless most of its labels are negative.
    """
    level_grid = sequence(lit(1), lit(control.levels))
    holdout = (
        Lookup(aggregate_labels_by_document(labels, label))
        .attach(metrics_df.filter("NOT base_failed"), ["doc_id"], "inner")
        .groupBy("stratum", "doc_id", expr("label >= 0.5 AS is_good"))
        .agg(
            F.min(
                array_min(F.filter(level_grid, lambda level: control.rejects(level)))
            ).alias("fails_from")
        )
    )
    rejection_counts = Lookup(
        holdout.groupBy("stratum", "is_good", "fails_from")
        .count()
        .withColumn("level", explode(level_grid))
        .groupBy("stratum", "level")
        .agg(
            expr("sum(IF(is_good, count, 0)) AS good"),
            expr("sum(IF(is_good AND fails_from <= level, count, 0)) AS good_rejected"),
            expr(
                "sum(IF(NOT is_good AND fails_from <= level, count, 0)) AS bad_rejected"
            ),
        )
    )
    n_strata = max(rejection_counts.rows // control.levels, 1)
    p_value = binomial_p_value(
        col("good_rejected"), col("good"), control.max_false_rejection
    )
    valid_levels = rejection_counts.frame.withColumn("p_value", p_value).filter(
        col("p_value") <= (1 - control.confidence) / n_strata
    )
    best_level = min_by(
        struct(*valid_levels.columns),
        expr("struct(good_rejected - bad_rejected, level)"),
    )
    selected_levels = (
        valid_levels.groupBy("stratum").agg(best_level.alias("best")).select("best.*")
    )
    cutoffs = (
        cutoff.alias(name) for name, cutoff in control.cutoffs(col("level")).items()
    )
    return selected_levels.withColumn("cutoffs", struct(*cutoffs))


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols``, the counts used by the rules, and ``base_failed``, without a shuffle.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    text = col("_text")
    words, lines = col("_words"), col("_lines")
    tokenized_df = docs.select(
        *passthrough_cols, sanitize_text().alias("_text")
    ).withColumns(
        {
            "_words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "_lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    metrics_df = tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return metrics_df.drop("_text", "_words", "_lines").withColumn(
        "base_failed", expr(BASE_FAILED)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by 64-bit hash makes duplicates adjacent, avoiding quadratic time."""

    def hash_ngram(word: Column, index: Column) -> Column:
        return xxhash64(
            word, *(words[index + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, index: struct(value.alias("hash"), index.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    return let(
        transform(
            F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0))),
            hash_ngram,
        ),
        count_from_hashes,
    )
