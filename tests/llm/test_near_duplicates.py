import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    replace_words,
    split_words,
)
from tests.support import frame, collect_sorted_rows
from tillroll.llm import near_duplicates
from tillroll.llm.families import build_remaining_tiles
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tillroll.llm.queries import NEAR_DUPLICATE_SIMILARITY, near_duplicate_groups
from tillroll.specs import load_sql


def find_similar_pairs(texts, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for words in (split_words(text.encode().lower().decode()) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    threshold = Fraction(str(similarity.threshold))
    return shingle_sets, [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if shingle_sets[left]
        and len(shingle_sets[left] & shingle_sets[right])
        >= threshold * len(shingle_sets[left] | shingle_sets[right])
    ]


def brute_force_near_duplicates(texts, similarity):
    (shingle_sets, pairs), labels = find_similar_pairs(texts, similarity), list(
        range(len(texts))
    )
    for left, right in pairs:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_boundary_texts():
    """Generate boundary cases for the similarity threshold.

    Includes variants on both sides of the threshold, a chain of overlapping texts, texts sharing a passage,
    and pairs exactly at and just below the threshold.
    """
    rng = random.Random(0)
    base_text = generate_text("base", 120)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randrange(7)), f"w{n % 9}")
        for n in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 40)}" for n in range(80)
    ]
    for seed, (full_length, prefix_length) in enumerate(
        [(102, 87), (102, 86), (104, 84), (104, 83)] * 5
    ):
        texts += [
            generate_text(f"edge {seed}", full_length),
            generate_text(f"edge {seed}", prefix_length),
        ]
    texts += [
        "",
        " ",
        "a",
        "A",
        "a b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
        *[base_text] * 50,
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = generate_boundary_texts()
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, make_document_rows(texts)))
    ) == brute_force_near_duplicates(texts, SimilarityConfig())


def test_splitting_groups_into_blocks_preserves_components(spark):
    texts = generate_boundary_texts()
    result_df = find_near_duplicates(
        create_documents_df(spark, make_document_rows(texts)),
        NEAR_DUPLICATE_SIMILARITY,
        block_bytes=12_000,
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        texts, NEAR_DUPLICATE_SIMILARITY
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of every tile, as one list for each of the two passes."""
    sizes = []
    original_connect = near_duplicates._connect

    def record_tile_sizes(tiles_df, *args):
        sizes.append(list(collect_row_counts(tiles_df, "tile").values()))
        return original_connect(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_connect", record_tile_sizes)
    return sizes


@pytest.mark.usefixtures("as_if_large")
def test_large_cluster_resolves_without_cross_block_comparisons(spark, tile_sizes):
    texts = [
        replace_words(generate_text("base", 200), [n % 200], f"w{n}")
        for n in range(1500)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, make_document_rows(texts)), block_bytes=100_000
    )
    assert collect_row_counts(result_df, "component_id") == {(0,): len(texts)}
    within_block_sizes, cross_block_sizes = tile_sizes
    assert (
        max(within_block_sizes) < 80
        and sum(within_block_sizes) < 5 * len(texts)
        and not cross_block_sizes
    )


def test_prunes_cross_block_candidates_for_templated_pages_and_distinct_versions(
    spark, tile_sizes
):
    pages = [
        f"{generate_text('template', 100)} {generate_text(n, 25)}" for n in range(300)
    ]
    versions = [
        replace_words(generate_text("base", 200), range(start, start + 24), "new")
        for start in (0, 50, 100)
    ]
    variants = [
        replace_words(version, [n], f"w{n}")
        for version in versions
        for n in range(130, 200)
    ]
    texts = [*pages, *variants]
    result_df = find_near_duplicates(
        create_documents_df(spark, make_document_rows(texts)),
        NEAR_DUPLICATE_SIMILARITY,
        block_bytes=30_000,
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        texts, NEAR_DUPLICATE_SIMILARITY
    )
    assert sum(tile_sizes[1]) < len(texts)


@pytest.mark.usefixtures("as_if_large")
def test_tiles_cover_all_similar_pairs_across_components(spark):
    texts = [text for text in generate_boundary_texts() if text.strip()]
    rng = random.Random(1)
    nodes = [rng.choice([-1, -2, -3, row_id]) for row_id in range(len(texts))]
    rows = [
        (0, row_id, nodes[row_id], 1000, rng.randrange(9), text)
        for row_id, text in enumerate(texts)
    ]
    members_df = frame(
        spark,
        "family bigint, row bigint, node bigint, load bigint, centrality bigint, text string",
        rows,
    )
    tiles = collect_sorted_rows(
        build_remaining_tiles(
            members_df.drop("text"), members_df, NEAR_DUPLICATE_SIMILARITY, 20_000
        ),
        "row",
        "tile",
        "probes",
    )
    tiles_by_row = defaultdict(dict)
    bipartite_tiles = {tile for _, tile, is_probe in tiles if not is_probe}
    for row_id, tile, is_probe in tiles:
        tiles_by_row[row_id][tile] = is_probe
    for left, right in find_similar_pairs(texts, NEAR_DUPLICATE_SIMILARITY)[1]:
        shared_tiles = tiles_by_row[left].keys() & tiles_by_row[right].keys()
        is_candidate_pair = any(
            tile not in bipartite_tiles
            or tiles_by_row[left][tile] != tiles_by_row[right][tile]
            for tile in shared_tiles
        )
        assert is_candidate_pair or nodes[left] == nodes[right]
    assert max(Counter(tile for _, tile, _ in tiles).values()) < 60


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = pa.array(
        [generate_text(seed, size) for seed in range(300) for size in (102, 87)]
    )
    signatures = NEAR_DUPLICATE_SIMILARITY.signatures(
        NEAR_DUPLICATE_SIMILARITY.shingle_sets(texts)
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.6)
    assert collisions.std() == pytest.approx(np.sqrt(64 * 0.85 * 0.15), rel=0.15)
    assert collisions.min() > NEAR_DUPLICATE_SIMILARITY.min_collisions > 32
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.05)


def test_deduplicates_edge_case_rows(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    duplicates = Counter(
        row for row in EDGE_CASE_ROWS if row[0] in (4, 2**63 - 1)
    ) + Counter({EDGE_CASE_ROWS[-3]: 2})
    deduplicated_df = remove_near_duplicates(docs)
    assert (
        deduplicated_df.columns[4:] == list(CONFLICTING_COLUMNS)
        and collect_row_counts(deduplicated_df) == Counter(EDGE_CASE_ROWS) - duplicates
    )
    canonical_ids = {4: 3, 2**63 - 1: -(2**63)}
    expected = Counter(
        (doc_id, canonical_ids.get(doc_id, doc_id)) for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(find_near_duplicates(docs), "doc_id", "component_id")
        == expected
    )
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, medium_tables):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'")
    expected = sorted(
        connection.sql(load_sql("llm", "near_duplicate_groups")).fetchall()
    )
    assert collect_sorted_rows(near_duplicate_groups(spark, medium_tables)) == expected
