import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    replace_words,
    read_parquet_rows,
)
from tests.support import frame, collect_sorted_rows
from tillroll.llm import bloom
from tillroll.llm.decontamination import (
    OVERLAP_RULES,
    OverlapRule,
    decontaminate,
    find_contamination,
)
from tillroll.llm.queries import benchmark_overlaps

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("overlap", [*OVERLAP_RULES, OverlapRule(20, 3)])
def test_at_least_one_seed_matches_after_allowed_substitutions(overlap):
    word_hashes = np.random.default_rng(0).integers(
        0, 2**63, overlap.words, dtype=np.uint64
    )
    for positions in combinations(range(overlap.words), overlap.substitutions):
        modified_hashes = word_hashes.copy()
        modified_hashes[list(positions)] += np.uint64(1)
        assert any(
            original[0] == modified[0]
            for original, modified in zip(
                overlap.seeds(word_hashes), overlap.seeds(modified_hashes)
            )
        )


def brute_force_contamination(text, items):
    words, matches = text.split(), {}
    for item_id, item in enumerate(item.split() for item in items):
        window_size, max_substitutions = next(
            (rule for rule in OVERLAP_RULES if rule.words <= len(item)),
            OVERLAP_RULES[0],
        )
        for start in range(len(words) - window_size + 1):
            for item_start in range(len(item) - window_size + 1):
                substitutions = sum(
                    a != b
                    for a, b in zip(
                        words[start : start + window_size], item[item_start:]
                    )
                )
                if substitutions <= max_substitutions:
                    matches.setdefault((start, start + window_size), []).append(
                        (substitutions, item_id)
                    )
    if not matches:
        return False, 0, None, None, None, None
    starts, ends = zip(*matches)
    return (
        True,
        len(matches),
        min(starts),
        max(ends),
        *min(sum(matches.values(), []))[::-1],
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_overlaps_match_brute_force(spark, request, monkeypatch, filter_is_full):
    if filter_is_full:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(bloom, "_MOST_BITS", 64)
    rng = random.Random(0)
    items = [
        generate_text(f"item {size}", size, vocabulary=30)
        for size in (5, 8, 9, 11, 13, 20, 40, 20)
    ]
    # Passages are deliberately corrupted by up to five substitutions.
    passages = [
        replace_words(item, rng.sample(range(len(item.split())), count))
        for item in items
        for count in range(6)
    ]
    texts = [
        f"{generate_text(n, n % 7, 30)} {passage} {generate_text(n + 0.5, n % 5, 30)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        " ".join(items[4].split()[:7]),
        " ".join(items[4].split()[7:]),
        *[items[6]] * 30,
    ]
    result_df = find_contamination(
        create_documents_df(spark, make_document_rows(texts)),
        frame(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df) == expected
    assert {row[-1] for row in expected} == {None, 0, 1, 2}


def test_edge_case_rows_are_evaluated_individually(spark):
    long_text_tail = " ".join(generate_text("long", 60_000).split()[-15:])
    leaked_passages = [
        generate_text("one id", 30),
        generate_text("first without id", 30),
        generate_text("thrice", 30),
        long_text_tail,
    ]
    items = [
        (None, None),
        (1, ""),
        (2, "one"),
        *((None, text.upper().replace(" ", ",\n")) for text in leaked_passages * 2),
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    benchmark = frame(spark, BENCHMARK_SCHEMA, items)
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns[4:] == list(CONFLICTING_COLUMNS)
    assert collect_row_counts(clean_df) == Counter(
        row
        for row in EDGE_CASE_ROWS
        if not any(text in (row[1] or "") for text in leaked_passages)
    )
    assert collect_row_counts(
        find_contamination(docs, frame(spark, BENCHMARK_SCHEMA, [])), "contaminated"
    ) == {(False,): len(EDGE_CASE_ROWS)}
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []


def test_flags_all_verbatim_matches_and_few_other_documents(spark, medium_tables):
    items = [text for (text,) in read_parquet_rows(medium_tables, "benchmark", "text")]
    texts = read_parquet_rows(medium_tables, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, medium_tables).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
