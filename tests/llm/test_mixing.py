import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import LARGE_DATA_CONF, frame, collect_sorted_rows
from tillroll.llm.mixing import Budget, assign_cyclic_weights, mix_sources, plan_mix
from tillroll.llm.queries import source_mix
from tillroll.session import session_settings


def compute_reference_targets(sizes, weights, budget):
    """Allocate the word budget by weight, capping each source at its epoch limit and redistributing the excess."""
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while active_sources:
        remaining_words = budget.scale * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_words
            * weights[source]
            / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        caps = {source: budget.max_epochs * sizes[source] for source in active_sources}
        allocations = {
            source: cap for source, cap in caps.items() if shares[source] > cap
        } or shares
        targets |= allocations
        active_sources -= allocations.keys()
    return targets


def assert_follows_targets(plan, texts, weights, budget):
    sizes = defaultdict(int)
    rows_by_source = defaultdict(list)
    for source, text in texts:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert Counter((row.source, row.size) for row in plan) == Counter(
        (s, len(split_words(text))) for s, text in texts
    )
    for source, target in compute_reference_targets(sizes, weights, budget).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_corpus_mix_meets_source_targets(spark, medium_tables):
    texts = read_parquet_rows(medium_tables, "documents", "source", "text")
    plan = source_mix(spark, medium_tables).collect()
    weights = dict(zip(sorted({source for source, _ in texts}), cycle([3, 1, 2])))
    assert_follows_targets(plan, texts, weights, Budget(1.5, 2))
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)


def test_skewed_source_sampling_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + ["tiny", None, "unweighted", "unwanted"]
    rows = [
        (n, generate_text(n, n * n % 97 if n % 10 != 6 else 2), "en", sources[n % 10])
        for n in range(500)
    ]
    rows.append((500, "", "en", "wordless"))
    weights = {
        "hot": 1.0,
        "tiny": 4.0,
        None: 0.5,
        "unwanted": 0.0,
        "wordless": 2.0,
        "absent": 9.0,
    }
    weights_df = frame(spark, "source string, weight double", list(weights.items()))
    budget = Budget(0.6, 2.5)
    plan = plan_mix(create_documents_df(spark, rows), weights_df, budget)
    assert_follows_targets(
        plan.collect(), [(source, text) for _, text, _, source in rows], weights, budget
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            plan_mix(create_documents_df(spark, rows[::-1]), weights_df, budget)
        ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(
        plan_mix(create_documents_df(spark, rows), weights_df, budget, seed=1)
    ) != collect_sorted_rows(plan)


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    weights_df = assign_cyclic_weights(docs, [3, 1, 2])
    budget = Budget(1.5, 2)
    assert collect_sorted_rows(weights_df) == [
        ("Books", 3),
        ("web", 1),
        ("ébooks", 2),
        (None, 3),
    ]
    plan = plan_mix(docs, weights_df, budget).collect()
    mixed_df = mix_sources(docs, weights_df, budget)
    assert_follows_targets(
        plan,
        [(source, text) for _, text, _, source in EDGE_CASE_ROWS],
        dict(collect_sorted_rows(weights_df)),
        budget,
    )
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )
    assert mixed_df.columns[4:] == list(CONFLICTING_COLUMNS) and collect_row_counts(
        mixed_df
    ).keys() <= set(EDGE_CASE_ROWS)


def test_empty_input_produces_empty_plan(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
