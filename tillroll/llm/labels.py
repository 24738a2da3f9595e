"""Prepare labelled documents for training and evaluating classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tillroll.llm.workers import sanitize_text


class Fold(NamedTuple):
    """A deterministic fold: documents where the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``remainder``."""

    remainder: int
    folds: int

    def holds(self) -> Column:
        """Return a predicate for membership in this fold. Rows with a null id belong to no fold."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


def aggregate_labels_by_document(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` (0 to 1) for each ``doc_id``, ignoring null ids and null labels."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Duplicate ids are resolved by keeping the text that sorts last in code point order.
    """
    sampled_labels = (
        aggregate_labels_by_document(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 if it is lower."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
