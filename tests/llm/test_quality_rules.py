import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import frame, collect_sorted_rows
from tillroll.llm.distributions import binomial_p_value
from tillroll.llm.quality_rules import (
    evaluate_quality_rules,
    calibrate,
    compute_text_metrics,
)
from tillroll.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed, n_symbols):
    """Generate a 100-word text with ``n_symbols`` symbols injected as noise."""
    return generate_text(seed, 100).replace(" ", "# ", n_symbols)


def test_text_metrics_match_reference(spark):
    rngs = [random.Random(seed) for seed in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "A\n", "<é\t"], k=rng.randrange(90)))
            for rng in rngs
        ),
    ]
    metrics_df = compute_text_metrics(
        create_documents_df(spark, make_document_rows(texts), clashing=True), "doc_id"
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_p_values_are_exact_binomial_tails(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 200), (130, 4000), (199, 4000)]
    counts_df = frame(
        spark, "failures bigint, trials bigint", [*cases, (0, 0), (5, 100), (7, 7)]
    )
    for failures, trials, p_value in collect_sorted_rows(
        counts_df, "*", binomial_p_value(col("failures"), col("trials"), 0.05)
    ):
        tail = Fraction(
            sum(comb(trials, k) * 19 ** (trials - k) for k in range(failures + 1)),
            20**trials,
        )
        assert p_value == pytest.approx(
            float(tail) if (failures, trials) in cases else 1, rel=1e-9
        )


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_are_calibrated_per_stratum_from_labels(spark):
    # In "code", good texts have up to 59 symbols, so a threshold that rejects the bad ones with 40 would reject too many good ones.
    doc_specs = (
        [(None, 1, 0)] * 150
        + [(None, 0, 40)] * 30
        + [("code", 1, n % 60) for n in range(300)]
    )
    doc_specs += (
        [("code", 0, 40)] * 300
        + [("code", 0, 95)] * 20
        + [("rare", 1, 0)] * 20
        + [("rare", 0, 95)] * 20
    )
    rows = [
        (doc_id, generate_text_with_symbols(doc_id, n_symbols), lang, "web")
        for doc_id, (lang, _, n_symbols) in enumerate(doc_specs)
    ]
    labels_df = frame(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, quality) for doc_id, (_, quality, _) in enumerate(doc_specs)],
    )
    result_df = evaluate_quality_rules(create_documents_df(spark, rows), labels_df)
    assert {
        doc_specs[row.doc_id] for row in result_df.filter("NOT kept").collect()
    } == {(None, 0, 40), ("code", 0, 95)}
    assert "Python" not in result_df._jdf.queryExecution().toString()


def test_calibration_corrects_for_multiple_strata_and_ignores_duplicates(spark):
    # A 5% bound at 95% confidence needs 59 documents with no failures for one stratum, or 72 each for two strata.
    rows = [
        (doc_id, generate_text(doc_id, 20), "en" if doc_id < 65 else "de", "web")
        for doc_id in range(137)
    ]
    metrics_df = compute_text_metrics(
        create_documents_df(spark, rows * 2), "doc_id", col("lang").alias("stratum")
    )
    labels_df = frame(
        spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in range(137)] * 2
    )
    assert collect_sorted_rows(
        calibrate(metrics_df.filter("stratum = 'en'"), labels_df), "stratum", "good"
    ) == [("en", 65)]
    assert collect_sorted_rows(calibrate(metrics_df, labels_df), "stratum", "good") == [
        ("de", 72)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    labels_df = frame(
        spark, "doc_id bigint, quality int", [(None, 1), (40, None), (41, 1), (41, 0)]
    )
    result_df = evaluate_quality_rules(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True), labels_df
    )
    assert collect_row_counts(result_df, "doc_id", "kept") == Counter(
        (doc_id, not compute_reference_metrics(text)[-1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        evaluate_quality_rules(
            create_documents_df(spark, []), labels_df.limit(0)
        ).collect()
        == []
    )


def test_quality_verdicts_retain_good_documents(spark, medium_tables):
    texts = dict(read_parquet_rows(medium_tables, "documents", "doc_id", "text"))
    labels = dict(read_parquet_rows(medium_tables, "labels", "doc_id", "quality"))
    rows = quality_verdicts(spark, medium_tables).collect()
    assert {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in rows
    } == {doc_id: compute_reference_metrics(text) for doc_id, text in texts.items()}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
