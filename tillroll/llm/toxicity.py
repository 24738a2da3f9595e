"""Toxicity scoring with logistic regression on hashed n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Each feature has its own learning rate, and L1 regularisation leaves only a few hundred nonzero weights, so the
model is small enough to broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tillroll.llm.additive_model import logistic
from tillroll.llm.labels import sample_labelled_documents, with_prediction
from tillroll.llm.words import (
    LOW_BYTE_MASKS,
    RaggedArray,
    tokenize_alphanumeric,
    mix64,
    hash_windows,
)
from tillroll.llm.workers import map_text_partitions, apply_text_udf
from tillroll.workspace import materialize_with_metrics

# Token offsets for each n-gram feature: unigrams, bigrams and skip-bigrams with a one-word gap.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# Word prefix lengths in bytes. Prefix features approximate stemming, so inflections of a word share weights.
_STEM_BYTES = (4, 5, 6, 8)

_HASH_BITS = 22

# Two reserved buckets: one for the intercept, and a padding bucket for absent features that never gets a weight.
_INTERCEPT = 1 << _HASH_BITS
_NOTHING = (1 << _HASH_BITS) + 1

# Target training set size per task. A task holds its features in memory, at about four bytes per byte of text.
_EXAMPLES_PER_TASK = 5000
_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss so far. A weight is zero where ``abs(z) <= l1``.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: an ``intercept`` and ``weights`` for up to 2**22 hash ``buckets``."""

    intercept: float
    buckets: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, n_words = _hash_features(texts)
        matches = np.flatnonzero(np.isin(features.values, self.buckets, kind="table"))
        doc_idx = np.searchsorted(features.offsets, matches, "right") - 1
        packed_keys, counts = np.unique(
            doc_idx << _HASH_BITS | features.values[matches], return_counts=True
        )
        doc_idx, buckets = np.divmod(packed_keys, 1 << _HASH_BITS)
        terms = self.weights[
            np.searchsorted(self.buckets, buckets)
        ] * _compute_feature_values(counts, n_words[doc_idx])
        return logistic(self.intercept + np.bincount(doc_idx, terms, len(texts)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a classifier for the 0/1 column ``label`` on the full texts of up to ``max_examples`` labelled documents.

    Examples are hash-partitioned by document id. Each task runs FTRL on its partition and the weights are
    averaged (Mann et al., 2009), so the model does not depend on how the input is partitioned. With no training
    examples, the model predicts every text as non-toxic.
    """
    sample_df, metrics = materialize_with_metrics(
        sample_labelled_documents(docs, labels, label, max_examples),
        rows=count("*"),
        size=F.sum(octet_length("text")),
    )
    n_tasks = math.ceil(
        max(
            metrics["rows"] / _EXAMPLES_PER_TASK,
            (metrics["size"] or 0) / _BYTES_PER_TASK,
            1,
        )
    )
    assigned_df = sample_df.withColumn(
        "task", pmod(xxhash64("doc_id"), lit(n_tasks)).cast("int")
    )
    sorted_df = assigned_df.repartitionById(n_tasks, "task").sortWithinPartitions(
        "task", "doc_id"
    )
    weights_df = map_text_partitions(
        sorted_df, partial(_learn, ftrl), "bucket long, weight double"
    )
    # Sum as decimals so that the result does not depend on summation order.
    weight_sum = F.sum(col("weight").cast("decimal(24, 12)")).cast("double")
    mean_weights = (
        weights_df.groupBy("bucket")
        .agg((weight_sum / n_tasks).alias("weight"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets = mean_weights["bucket"].to_numpy()
    weights = mean_weights["weight"].to_numpy()
    return ToxicityModel(
        float(weights[-1]) if len(weights) else _prior_log_odds([]),
        buckets[:-1],
        weights[:-1],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

    Only the text is used; a null or empty text is scored from the intercept alone. Rows are scored independently,
    without a shuffle.
    """
    return with_prediction(docs, _score(docs, model))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model_bc.value.probabilities(texts)),
        "double",
    )


def _hash_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hash bucket of each feature occurrence, and the word count of each text."""
    tokens = tokenize_alphanumeric(texts)
    n_remaining = tokens.hashes.room()
    features = [
        (hash_windows(tokens.hashes.values, offsets), n_remaining > offsets[-1])
        for offsets in _NGRAM_OFFSETS
    ]
    features += [
        (mix64(tokens.heads & LOW_BYTE_MASKS[n_bytes]), tokens.lengths >= n_bytes)
        for n_bytes in _STEM_BYTES
    ]
    shift = np.uint64(64 - _HASH_BITS)
    buckets = np.column_stack(
        [
            np.where(mask, (hashes >> shift).astype(np.int32), _NOTHING)
            for hashes, mask in features
        ]
    )
    return (
        RaggedArray(buckets.ravel(), tokens.hashes.offsets * len(features)),
        tokens.hashes.sizes,
    )


def _compute_feature_values(
    counts: np.ndarray, n_words: np.ndarray | int
) -> np.ndarray:
    """Compute log-scaled term frequencies per 300 words, smoothed to avoid extreme values in very short texts."""
    return np.log1p(counts * (300 / (n_words + 100)))


def _learn(
    ftrl: FtrlConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_iter_examples(batches), itemgetter(0)):
        examples = [example for _, *example in group]
        z, n = np.zeros((2, 1 << _HASH_BITS), np.float32)
        intercept = _prior_log_odds([label for label, _, _ in examples])
        intercept_n = 0.0
        rng = np.random.default_rng(0)
        for idx in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(ftrl.epochs)]
        ):
            label, buckets, values = examples[idx]
            z_prev, n_prev = z[buckets], n[buckets]
            weights = ftrl.weights(z_prev, n_prev)
            error = float(logistic(intercept + float((weights * values).sum()))) - label
            gradient = error * values
            n[buckets] = n_new = n_prev + gradient * gradient
            z[buckets] = (
                z_prev
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_prev)) / ftrl.alpha * weights
            )
            intercept_n += error * error
            intercept -= ftrl.alpha * error / (ftrl.beta + math.sqrt(intercept_n))
        active_buckets = np.flatnonzero(np.abs(z) > ftrl.l1)
        weights = ftrl.weights(z[active_buckets], n[active_buckets]).astype(np.float64)
        yield pa.record_batch(
            {
                "bucket": np.append(active_buckets, _INTERCEPT),
                "weight": np.append(weights, intercept),
            }
        )


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Yield the task id, label, feature buckets and feature values of each example."""
    for batch in batches:
        features, n_words = _hash_features(batch["text"])
        task_ids = batch["task"].to_pylist()
        labels = batch["label"].to_pylist()
        for task_id, label, doc_buckets, word_count in zip(
            task_ids, labels, features.runs(), n_words
        ):
            buckets, counts = np.unique(
                doc_buckets[doc_buckets != _NOTHING], return_counts=True
            )
            yield task_id, label, buckets, _compute_feature_values(
                counts, word_count
            ).astype(np.float32)


def _prior_log_odds(labels: list[float]) -> float:
    """Return the log-odds of a toxic label, smoothed with pseudocounts of one toxic and nine non-toxic examples."""
    return math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 9))
