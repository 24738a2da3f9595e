"""Compare the skew-safe operators with brute-force implementations on inputs with a hot key."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count_distinct,
    expr,
    greatest,
    least,
    spark_partition_id,
)

from tests.support import frame, collect_sorted_rows, query_duckdb
from tillroll.analytics.queries import product_centrality
from tillroll.operators import baskets as baskets_module
from tillroll.operators import graphs, repeats, scans, skew
from tillroll.operators.baskets import Baskets
from tillroll.operators.joins import Lookup
from tillroll.session import session_settings
from tillroll.specs import load_sql


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def generate_skewed_rows(num_rows=300):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    return [
        (
            rng.choice(keys),
            position,
            rng.randrange(-5, 9) if rng.random() < 0.1 else None,
        )
        for position in range(num_rows)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_and_previous_values_span_range_partitions(spark, keys):
    rows = generate_skewed_rows()
    expected_sums = []
    expected_previous = []
    for key, position, _ in rows:
        group = [
            (i, value)
            for row_key, i, value in rows
            if value is not None and (row_key == key or not keys)
        ]
        expected_sums.append(
            (
                position,
                sum(value for i, value in group if i <= position),
                sum(value for _, value in group),
            )
        )
        expected_previous.append(
            (position, [None, *(value for i, value in group if i < position)][-1])
        )
    df = frame(spark, "key string, at int, value int", rows)
    assert (
        collect_sorted_rows(
            scans.add_running_sums(df, keys, ["at"], so_far="value"),
            "at",
            "so_far",
            "so_far_total",
        )
        == expected_sums
    )
    assert (
        collect_sorted_rows(
            scans.add_previous_non_null(df, keys, ["at"], latest="value"),
            "at",
            "latest",
        )
        == expected_previous
    )


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_are_exact(spark):
    rows = [(key, position % 40) for key, position, _ in generate_skewed_rows()]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    quantiles = {"low": Fraction(1, 5), "middle": Fraction(1, 2), "top": Fraction(1)}
    histogram = (
        frame(spark, "key string, value int", rows).groupBy("key", "value").count()
    )
    assert set(
        collect_sorted_rows(
            scans.exact_quantiles(histogram, ["key"], "value", "count", quantiles)
        )
    ) == {
        (
            key,
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            len(values),
        )
        for key, values in groups.items()
    }


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_native_join(spark, how, nulls_match):
    facts = frame(spark, "key string, at int, value int", generate_skewed_rows() * 2)
    limits = frame(
        spark,
        "key string, below int",
        [("hot", 100), ("hot", 200), (None, 50), ("a", 999), ("y", 1)],
    )
    in_range = expr("at < below")
    renamed_limits = limits.withColumnRenamed("key", "other")
    expected = facts.join(
        renamed_limits,
        expr("key <=> other" if nulls_match else "key = other") & in_range,
        how,
    )
    joined = Lookup(limits).attach(
        facts, ["key"], how, condition=in_range, nulls_match=nulls_match
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected.drop("other"))


@pytest.mark.usefixtures("as_if_large")
def test_hot_join_key_matches_across_integer_types(spark):
    facts = frame(spark, "key int", [(7,)] * 50)
    names = frame(spark, "key bigint, name string", [(7, "seven")])
    assert (
        collect_sorted_rows(Lookup(names).attach(facts, ["key"])) == [(7, "seven")] * 50
    )


def test_lookup_compares_uncompressed_size_to_broadcast_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert Lookup(spark.range(1000).selectExpr("id", "'x' AS text")).is_small
        assert not Lookup(
            spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
        ).is_small


def test_salting_splits_a_hot_key_even_if_its_rows_are_identical(spark):
    facts = spark.range(60_000, numPartitions=3).selectExpr(
        "IF(id < 20000, -1, id) AS key"
    )
    bucket_sizes = (
        skew.KeySalter(facts, ["key"])
        .split(facts)
        .groupBy("key", skew.SALT_COLUMN)
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 2_500
    assert bucket_sizes.filter(f"key >= 0 AND {skew.SALT_COLUMN} != 0").count() == 0


def test_salting_splits_all_300_hot_keys_without_sorting_other_rows(spark, capsys):
    facts = spark.range(90_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, id, -1 - id DIV 3 % 300) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        salted = skew.KeySalter(facts, ["key"]).split(facts)
    salts_per_key = dict(
        salted.groupBy("key")
        .agg(count_distinct(skew.SALT_COLUMN))
        .filter("key < 0")
        .collect()
    )
    assert len(salts_per_key) == 300 and min(salts_per_key.values()) >= 8
    salted.explain()
    unsalted_plan, _, salted_plan = capsys.readouterr().out.partition("Range")
    assert "Sort" not in unsalted_plan and "Sort" in salted_plan


@pytest.mark.usefixtures("either_size")
def test_lookup_prefilters_rows_that_cannot_match(spark):
    facts = spark.range(20_000).selectExpr("nullif(int(id), 5) AS key")
    lookup = Lookup(spark.range(0, 20_000, 10).toDF("key"))
    candidates, unmatched = lookup.sieve(facts, ["key"])
    assert (
        candidates.filter("key % 10 = 0").count() == 2000 and unmatched.count() > 17_900
    )
    assert collect_sorted_rows(
        lookup.remove_from(facts, ["key"])
    ) == collect_sorted_rows(facts.filter("NOT key % 10 <=> 0"))


def test_salting_is_independent_of_row_order_within_partition(spark):
    rows = generate_skewed_rows() * 2
    first_attempt, retry = (
        frame(spark, "key string, at int, value int", rows[::step]).coalesce(1)
        for step in (1, -1)
    )
    salter = skew.KeySalter(first_attempt, ["key"])
    assert collect_sorted_rows(
        salter.split(first_attempt).repartition(skew.SALT_COLUMN)
    ) == collect_sorted_rows(salter.split(retry))


def test_deduplication_avoids_partition_skew_from_large_days_and_hot_keys(
    spark, monkeypatch
):
    df = spark.range(900_000, numPartitions=3).selectExpr(
        "nullif(greatest(id - 299999, 0), 0) AS key"
    )
    df = df.withColumn(
        "day", expr("IF(key % 10 = 0, DATE'2024-05-01' + int(key % 300), NULL)")
    )
    deduplicated = repeats.deduplicate_by_day(df, "day", ["key"], [asc("key")])
    file_row_counts = (
        deduplicated.groupBy("day", spark_partition_id()).count().collect()
    )
    assert (
        sum(row["count"] for row in file_row_counts) == 600_001
        and len(file_row_counts) < 45
    )

    monkeypatch.setattr(
        repeats, "keep_best_row", lambda repartitioned, *_: repartitioned
    )
    partition_sizes = (
        repeats.deduplicate_by_day(df, "day", ["key"], [])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 110_000


@pytest.mark.parametrize(("partitions", "tasks"), [(10, 40), (100, 200), (300, 1200)])
def test_deduplication_does_not_cross_shuffle_bypass_merge_threshold(
    spark, monkeypatch, partitions, tasks
):
    monkeypatch.setattr(repeats, "_FEWEST_ROWS_PER_TASK", 1)
    df = spark.range(1200, numPartitions=1).selectExpr(
        "id AS key", "DATE'2024-05-01' + int(id % 3) AS day"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert (
            repeats.deduplicate_by_day(
                df, "day", ["key"], [asc("key")]
            ).rdd.getNumPartitions()
            == tasks
        )


def test_rows_are_repeated_and_numbered(spark):
    repeated = skew.repeat_rows(
        frame(spark, "key string, n bigint", [("a", 1), ("b", 6), ("c", 7)]), "n", 3
    )
    assert collect_sorted_rows(repeated) == [
        (key, n) for key, count in zip("abc", (1, 6, 7)) for n in range(1, count + 1)
    ]


@pytest.mark.parametrize(("block_items", "min_baskets"), [(1000, 3), (4, 3), (4, 1)])
@pytest.mark.usefixtures("either_size")
def test_frequent_pairs_are_exact_for_any_basket_size(spark, block_items, min_baskets):
    rng = random.Random(2)
    basket_items = [
        rng.sample(range(30), size)
        for size in [30, 25, 20, 12, 9, 6, *rng.choices([1, 2, 3, 4], k=60)]
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets(
        frame(spark, "basket int, item int", rows + rows[::7]), block_items
    )
    named_pairs = baskets.with_names(
        baskets.with_names(baskets.frequent_pairs(min_baskets), "id"), "other"
    )
    counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            named_pairs, least("id", "other"), greatest("id", "other"), "baskets"
        )
        == expected
    )
    assert dict(
        collect_sorted_rows(baskets.item_counts(), "item", "baskets")
    ) == Counter(item for _, item in rows)


def test_partially_overlapping_oversized_baskets_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidate_counts = []
    original_fn = baskets_module._missed_meetings
    rows = [
        (basket, item) for item in range(400) for basket in rng.sample(range(20), 3)
    ]

    def record_candidate_count(candidates, oversized):
        candidate_counts.append(candidates.count())
        return original_fn(candidates, oversized)

    monkeypatch.setattr(baskets_module, "_missed_meetings", record_candidate_count)
    baskets = Baskets(frame(spark, "basket int, item int", rows), block_items=10)
    named_pairs = baskets.with_names(
        baskets.with_names(baskets.frequent_pairs(3), "id"), "other"
    )
    basket_items = [
        [item for basket, item in rows if basket == basket_id]
        for basket_id in range(20)
    ]
    counts = Counter(pair for items in basket_items for pair in combinations(items, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        collect_sorted_rows(
            named_pairs, least("id", "other"), greatest("id", "other"), "baskets"
        )
        == expected
    )
    assert 0 < candidate_counts[0] < 1.5 * len(expected) < len(counts) / 100


def test_two_full_catalogue_baskets_do_not_cause_pair_explosion(spark):
    oversized_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    baskets = Baskets(
        oversized_baskets.union(
            frame(spark, "basket bigint, item bigint", [(2, 5), (2, 6)])
        )
    )
    assert collect_sorted_rows(baskets.frequent_pairs(3), "baskets") == [(3,)]
    assert collect_sorted_rows(baskets.frequent_sets(3)) == [([5, 6], 3)]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(3)
    basket_items = [
        sorted(rng.sample("abcdefghij", rng.randrange(1, 7))) for _ in range(40)
    ] + [list("abcdef")] * 4
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(2, 7)
        for itemset in combinations(items, size)
    )
    frequent_itemsets = Baskets(
        frame(spark, "basket int, item string", rows * 2), block_items=8
    ).frequent_sets(4)
    assert collect_sorted_rows(frequent_itemsets) == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )


def test_connected_components_span_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1300), 300)
    chains = [*zip(range(300), range(1, 301)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges = [
        *chains,
        *((2500, leaf) for leaf in range(2000, 2500)),
        (7, 8),
        (5000, 5000),
    ]
    expected_components = (range(301), range(1000, 1300), range(2000, 2501))
    components = graphs.connected_components(
        frame(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(components) == [
        (node, component[0])
        for component in expected_components
        for node in component[1:]
    ]


def compute_reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    node_index = {node: i for i, node in enumerate(nodes)}
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weights[
            node_index[target], node_index[source]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15)
    )
    node_metrics = zip(nodes, (weights > 0).sum(0), weights.sum(0), scores)
    return [
        (node, degree, strength, pytest.approx(score, rel=1e-9))
        for node, degree, strength, score in node_metrics
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_matches_reference_on_stars_paths_and_disconnected_components(spark):
    edges = [
        *((0, leaf, 3) for leaf in range(1, 60)),
        (1, 100, 900),
        (100, 101, 4),
        (200, 201, 5),
    ]
    ranks = graphs.pagerank(
        frame(spark, "source int, target int, weight bigint", edges)
    )
    assert collect_sorted_rows(ranks) == compute_reference_pagerank(edges)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_product_centrality_matches_reference_pagerank(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    edges = [
        row[:3]
        for row in query_duckdb(tables_dir, load_sql("analytics", "product_pairs"))
    ]
    assert edges and collect_sorted_rows(
        product_centrality(spark, tables_dir)
    ) == compute_reference_pagerank(edges)
