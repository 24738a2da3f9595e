import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, write_parquet
from tillroll.llm.queries import shard_placement
from tillroll.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tillroll.session import session_settings


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shard_sizes_match_weights_and_resharding_moves_minimal_records(spark):
    layouts = {"base": [1, 2, 1, 4], "grown": [1, 2, 1, 4, 2], "retired": [1, 0, 1, 4]}
    shard_columns = (
        rendezvous_shard("id", weights).alias(name) for name, weights in layouts.items()
    )
    rows = spark.range(20_000).select(*shard_columns).collect()
    for name, weights in layouts.items():
        counts = Counter(row[name] for row in rows)
        fractions = [counts[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], rel=0.06
        )
    assert all(
        row.grown in (row.base, 4) and (row.retired == row.base or row.base == 1)
        for row in rows
    )


@pytest.mark.parametrize("weights", [0, [], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_skewed_key_is_split_across_tasks_with_deterministic_slots(spark):
    rows = make_document_rows(map(str, range(600))) + [(7, "7", "en", "web")] * 600
    with session_settings(spark, LARGE_DATA_CONF):
        sharded_df = assign_shards(create_documents_df(spark, rows).repartition(8), 3)
    assert (
        max(spark.read.parquet(path).count() for path in sharded_df.inputFiles()) < 500
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    assert collect_sorted_rows(
        assign_shards(create_documents_df(spark, rows[::-1]), 3)
    ) == collect_sorted_rows(sharded_df)


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True).selectExpr(
        "*", "'x' AS Shard", "'y' AS slot"
    )
    write_shards(assign_shards(docs_df, 4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df) == Counter(EDGE_CASE_ROWS)
    assert_contiguous_slots(collect_sorted_rows(written_df, "shard", "slot"))
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []


def test_shard_placement_reports_every_row(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    placement_df = shard_placement(spark, str(tmp_path))
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    )
    assert (
        collect_row_counts(placement_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert all(
        0 <= shard < 40 and grown_shard in (shard, 40)
        for shard, grown_shard in collect_sorted_rows(
            placement_df, "shard", "grown_shard"
        )
    )
    assert "Python" not in placement_df._jdf.queryExecution().toString()
