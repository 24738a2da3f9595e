"""Score document quality with an additive model over surface-level text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tillroll.llm.labels import sample_labelled_documents, with_prediction
from tillroll.llm.text_features import FEATURES, extract_text_features
from tillroll.llm.workers import apply_text_udf


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier for the 0/1 ``label`` column on the texts of up to ``max_examples`` labelled documents.

    Features are computed on the executors, so only about 130 bytes per example are collected to the driver.
    With no training examples, the model scores every text as 0.5.
    """
    features_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
    )
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    examples = (
        sample.select("doc_id", "label", features_col.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.reshape(
        examples["features"].combine_chunks().flatten().to_numpy(), (-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score`` (probability that the full text is good) and ``predicted`` (1 if ``score >= 0.5``).

    The score depends only on the text, with null treated as empty. Rows are scored independently, without a shuffle.
    """
    score = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    return with_prediction(docs, score)
