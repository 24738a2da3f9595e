"""Cluster near-duplicate documents using an inverted index join on their MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, with the first as the representative.
2. Each representative is indexed under every (coordinate, value) of its signature. Similar documents collide in at
   least ``T`` posting lists, so they still share one if each skips its ``T - 1`` longest (Li et al., 2008). The
   remaining lists form the document's prefix. Most prefixes are empty, and the long posting lists of common passages
   are skipped by all documents except those that consist of such passages.
3. Prefix lists that start with the same document are merged into a group, so a family of duplicates is processed a
   few times instead of once per list. A task counts collisions within a group over all coordinates, including skipped
   ones, verifies pairs that reach ``T`` against their full shingle sets, and emits at most one edge per member.
4. A group that is too large for one task is split into blocks, with its most central member replicated to each. This
   resolves most of a large family in linear time. Members still in different components are then compared across block
   pairs, unless an exact bound rules out an edge (see ``families``). No edge is lost, and a task holds at most two blocks.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from tillroll.llm.families import choose_block_size, build_remaining_tiles
from tillroll.llm.minhash import SimilarityConfig, merge_similar
from tillroll.llm.rows import KeyedRows
from tillroll.llm.words import to_list_array
from tillroll.llm.workers import map_text_partitions, apply_text_udf, sanitize_text
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import Lookup
from tillroll.operators.skew import (
    KeySalter,
    get_shuffle_partitions,
    repartition_by_keys,
)
from tillroll.workspace import materialize, materialize_with_metrics

# A document's task load is its size in bytes plus this overhead. A maximum-size block holds up to 8,192 documents.
_DOCUMENT_OVERHEAD_BYTES = 1024
BLOCK_BYTES = 1 << 23

_EDGES_PER_BATCH = 10_000


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per component, as chosen by :func:`find_near_duplicates`, preserving all columns."""
    rows = KeyedRows(docs)
    return rows.without(
        _assign_components(rows, similarity, BLOCK_BYTES).filter("node != row")
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, with nulls ordered last. Text is tokenized on
    ASCII whitespace, with A to Z lowercased. A text that is null or has no words matches nothing. Rows with null
    or duplicate ids are evaluated individually, and one of a set of identical rows is kept. ``block_bytes`` limits
    the text size per block and does not affect the result.
    """
    rows = KeyedRows(docs.select("doc_id", "text"))
    assignments = _assign_components(rows, similarity, block_bytes)
    if rows.by_id:
        assignments = assignments.withColumn("component_id", col("node"))
    else:
        assignments = Lookup(rows.select("doc_id").toDF("node", "component_id")).attach(
            assignments, ["node"]
        )
    return assignments.selectExpr(
        "doc_id", "n_shingles", "component_id", "node = row AS kept"
    )


def _assign_components(
    rows: KeyedRows, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, ``n_shingles`` and ``node``, the first row of its component."""
    texts = rows.select("doc_id", "text")
    sketch_schema = "n_shingles long, fingerprint binary, signature array<long>"
    sketch = apply_text_udf(
        texts.sparkSession, partial(_compute_sketches, similarity), sketch_schema
    ).alias("sketch")
    sketches = materialize(
        texts.select("row", "doc_id", sketch).select("row", "doc_id", "sketch.*")
    )
    fingerprint_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), count("*"))
    )
    duplicate_groups = Lookup(
        fingerprint_groups.filter("`count(1)` > 1").select("fingerprint", "node")
    )
    assignments = duplicate_groups.attach(
        sketches, ["fingerprint"], salting=KeySalter(sketches, ["fingerprint"])
    )
    assignments = assignments.withColumn("node", coalesce("node", "row"))
    prefixes = Lookup(
        _compute_prefixes(
            assignments.filter("node = row AND n_shingles > 0"),
            similarity.min_collisions,
        )
    )
    assignments = assignments.select("row", "doc_id", "n_shingles", "node")
    if prefixes.rows:
        for components in _search_components(prefixes, texts, similarity, block_bytes):
            assignments = _relabel(assignments, "node", components)
    return assignments


def _compute_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return ``groups`` and ``centrality`` (total posting list length) for each ``row`` with a non-empty prefix."""
    postings = signatures.selectExpr("row", "posexplode(signature)").selectExpr(
        "row", "xxhash64(pos, col) AS list"
    )
    posting_lists = (
        postings.groupBy("list")
        .agg(count("*").alias("length"), F.min("row").alias("first"))
        .filter("length > 1")
    )
    return (
        Lookup(posting_lists)
        .attach(postings, ["list"], "inner")
        .groupBy("row")
        .agg(
            expr("collect_list(struct(length, first, list)) AS lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(size("lists") >= min_collisions)
        .withColumn(
            "prefix",
            F.slice(sort_array("lists"), 1, size("lists") - (min_collisions - 1)),
        )
        .select("row", "centrality", array_distinct("prefix.first").alias("groups"))
    )


def _search_components(
    prefixes: Lookup, corpus: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> Iterator[Lookup]:
    """Yield the components found within blocks, then their merges across blocks if any group had to be split."""
    candidates, _ = prefixes.sieve(corpus, ["row"])
    load = (octet_length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES).alias("load")
    texts = materialize(candidates.select("row", sanitize_text().alias("text"), load))
    members = (
        prefixes.frame.join(texts.drop("text"), "row")
        .withColumn("group", explode("groups"))
        .drop("groups")
    )
    members = materialize(members)
    groups = Lookup(
        members.groupBy("group")
        .agg(
            F.sum("load").alias("load"),
            expr("max_by(row, struct(centrality, row)) AS centre"),
            count("*"),
        )
        .filter("`count(1)` > 1"),
        load=zeroifnull(F.sum("load")),
        largest=zeroifnull(F.max("load")),
    )
    block_size = choose_block_size(
        groups.measured["load"] / get_shuffle_partitions(corpus.sparkSession),
        block_bytes,
    )
    group_members = groups.select(
        "group", "centre", f"ceil(load / {block_size}) AS blocks"
    ).attach(members, ["group"], "inner")
    block_id = expr(
        "explode(IF(row = centre, sequence(0, blocks - 1), array(pmod(xxhash64(row, group), blocks))))"
    )
    tiles = group_members.withColumn("block", block_id).selectExpr(
        "concat_ws(' ', group, block) AS tile", "true AS probes", "row", "row AS node"
    )
    components = _connect(tiles, texts, similarity)
    yield components
    if groups.measured["largest"] > block_size:
        centres = groups.frame.filter(col("load") > block_size).selectExpr(
            "group", "centre AS family"
        )
        family_members = Lookup(_relabel(centres, "family", components)).attach(
            members, ["group"], "inner"
        )
        family_members = family_members.selectExpr(
            "family", "row", "row AS node", "load", "centrality"
        ).distinct()
        tiles = build_remaining_tiles(
            _relabel(family_members, "node", components), texts, similarity, block_bytes
        )
        yield _connect(tiles, texts, similarity)


def _connect(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Lookup:
    """Return the ``component`` of each ``node`` connected to a smaller node by edges within the tiles."""
    partitioned_df = repartition_by_keys(
        tiles.join(texts.select("row", "text"), "row"), "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", desc("probes"))
    edges = map_text_partitions(
        sorted_df,
        partial(_generate_edge_batches, similarity),
        "source long, target long",
    )
    return Lookup(connected_components(edges))


def _relabel(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    labelled_df = components.select(f"node AS {column}", "component").attach(
        df, [column]
    )
    return labelled_df.withColumn(column, coalesce("component", column)).drop(
        "component"
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    fingerprints = [
        hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in shingle_sets.runs()
    ]
    fields = {
        "n_shingles": shingle_sets.sizes,
        "fingerprint": fingerprints,
        "signature": to_list_array(similarity.signatures(shingle_sets)),
    }
    return pa.record_batch(fields).to_struct_array()


def _generate_edge_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = _generate_edges(similarity, batches)
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            [list(endpoints) for endpoints in zip(*edge_batch)],
            names=["source", "target"],
        )


def _generate_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = similarity.shingle_sets(batch["text"])
            tile_columns = (
                batch[name].to_pylist() for name in ("tile", "probes", "node")
            )
            yield from zip(
                *tile_columns, shingle_sets.runs(), similarity.signatures(shingle_sets)
            )

    for _, tile_members in groupby(iter_members(), itemgetter(0)):
        _, probe_flags, nodes, shingle_sets, signatures = zip(*tile_members)
        component_labels = merge_similar(
            nodes, shingle_sets, np.array(signatures), sum(probe_flags), similarity
        )
        yield from {
            (node, label)
            for node, label in zip(nodes, component_labels.tolist())
            if node != label
        }
