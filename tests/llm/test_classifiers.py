import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import frame, collect_sorted_rows, write_parquet
from tillroll.llm import toxicity
from tillroll.llm.additive_model import BoostingConfig, fit_additive_model
from tillroll.llm.labels import sample_labelled_documents
from tillroll.llm.quality_classifier import fit_quality_model, score_quality
from tillroll.llm.queries import quality_scores, toxicity_scores
from tillroll.llm.text_features import FEATURES, extract_text_features
from tillroll.llm.toxicity import fit_toxicity_model, remove_toxic, score_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
QUERIES = [(quality_scores, "quality", 1, 3), (toxicity_scores, "toxic", 0, 5)]


def test_text_features_match_hand_computed_values():
    empty_features, text_features = (
        dict(zip(FEATURES, row))
        for row in extract_text_features(pa.array(["", "Ab ab\n#1234."]))
    )
    assert not any(empty_features.values())
    assert [text_features[name] * 12 for name in FEATURES[:6]] == pytest.approx(
        [1, 4, 1, 1, 1, 0]
    )
    assert [text_features[name] * 3 for name in FEATURES[-4:]] == pytest.approx(
        [2, 1, 2, 3]
    )


def test_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    pairwise_model, main_effects_model = (
        fit_additive_model(features[:2000], labels[:2000], BoostingConfig(pairs=pairs))
        for pairs in (1, 0)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        np.mean(pairwise_model.probabilities(features[2000:]).round() == labels[2000:])
        > 0.95
    )
    assert (
        np.mean(
            main_effects_model.probabilities(features[2000:]).round() == labels[2000:]
        )
        < 0.6
    )


@pytest.mark.parametrize(("query", "label", "remainder", "folds"), QUERIES)
def test_held_out_accuracy_and_recall_meet_thresholds(
    spark, large_tables, query, label, remainder, folds
):
    true_labels = dict(read_parquet_rows(large_tables, "labels", "doc_id", label))
    rows = collect_sorted_rows(query(spark, large_tables))
    assert [(doc_id,) for doc_id, *_ in rows] == sorted(
        read_parquet_rows(large_tables, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == remainder)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    label_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert np.mean([actual == predicted for actual, predicted in label_pairs]) > 0.98
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for actual, predicted in label_pairs
                    if actual == class_label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(("query", "label", "remainder", "folds"), QUERIES)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_tables, tmp_path, query, label, remainder, folds
):
    flipped_labels = [
        (
            doc_id,
            (
                1 - value
                if zlib.crc32(str(doc_id).encode()) % folds == remainder
                else value
            ),
        )
        for doc_id, value in read_parquet_rows(small_tables, "labels", "doc_id", label)
    ]
    write_parquet(
        tmp_path / "labels.parquet", f"doc_id bigint, {label} int", flipped_labels
    )
    texts = read_parquet_rows(small_tables, "documents", "doc_id", "text")
    write_parquet(
        tmp_path / "documents.parquet", "doc_id bigint, text string", texts[::-1]
    )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, small_tables)
    )


def test_distributed_training_learns_word_order_with_sparse_weights(spark, monkeypatch):
    # The synthetic toxic phrases differ from the non-toxic ones only in word order.
    monkeypatch.setattr(toxicity, "_EXAMPLES_PER_TASK", 300)
    phrases = {1: ["go away", "you {} fool"], 0: ["away go", "fool {} you"]}
    true_labels = [int(doc_id % 4 == 0) for doc_id in range(1000)]
    texts = [
        f"{generate_text(seed, 30)} {random.Random(seed).choice(phrases[toxic]).format(seed)} {generate_text(seed + 0.5, 30)}"
        for seed, toxic in enumerate(true_labels)
    ]
    labels = frame(
        spark, "doc_id bigint, toxic int", list(enumerate(true_labels[:900]))
    )
    model = fit_toxicity_model(
        create_documents_df(spark, make_document_rows(texts)), labels
    )
    assert len(model.weights) < 1000
    filtered_df = remove_toxic(
        create_documents_df(spark, make_document_rows(texts)[900:]), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(900, 1000) if not true_labels[doc_id]
    ]


def test_sample_respects_limit_with_duplicate_documents_and_labels(spark):
    docs = create_documents_df(spark, make_document_rows("abcdefgh") * 5)
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, quality, None) for doc_id in range(8) for quality in (0, 1, None)],
    )
    assert [
        row.label
        for row in sample_labelled_documents(docs, labels, "quality", 3).collect()
    ] == [0.5] * 3


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_handles_edge_case_rows_and_missing_labels(spark, fit, score):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    labels = [
        (None, 1, 1),
        (3, None, None),
        (40, 1, 0),
        (40, 0, 1),
        (41, 1, 1),
        (0, 0, 0),
        (10, 1, 0),
        (999, 1, 1),
    ]
    for label_rows in (labels, []):
        model = fit(docs, frame(spark, LABELS_SCHEMA, label_rows))
        scores = collect_row_counts(score(docs, model), "text", "score")
        assert scores.total() == len(EDGE_CASE_ROWS) and len(scores) == len(
            {row[1] for row in EDGE_CASE_ROWS}
        )
        score_by_text = dict(scores.keys())
        assert score_by_text[None] == score_by_text[""] and all(
            0 <= value <= 1 for value in score_by_text.values()
        )
    assert score(create_documents_df(spark, []), model).collect() == []
