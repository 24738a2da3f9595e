"""Queries that run the corpus operators with production settings over the full tables of a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.host_reputation import classify_urls
from tillroll.llm.labels import Fold, aggregate_labels_by_document
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.mixing import Budget, assign_cyclic_weights, plan_mix
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.quality_classifier import fit_quality_model, score_quality
from tillroll.llm.quality_rules import evaluate_quality_rules
from tillroll.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillroll.llm.sharding import assign_shards, rendezvous_shard
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tillroll.llm.urls import url_path
from tillroll.llm.workers import sanitize_text
from tillroll.operators.joins import Lookup
from tillroll.sources.tables import table_path
from tillroll.workspace import create_temp_output_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
QUALITY_HOLDOUT = Fold(remainder=1, folds=3)
TOXICITY_HOLDOUT = Fold(remainder=0, folds=5)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = Budget(scale=1.5, max_epochs=2)
SHARDS = 40
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~TOXICITY_HOLDOUT.holds()
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir), train_labels)


def token_offsets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = create_temp_output_path(spark)
    write_token_files(read_corpus_table(spark, data_dir), path, tokenizer_file, END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of ``SECRET_PATTERNS`` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the manual URL rules and falling back to host reputation.

    A page whose path ends in the id of a labelled document counts as bad if that document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(toxic, 1 - quality) AS bad"
    )
    doc_id = (
        regexp_extract(url_path("url"), r"/(\d+)(\.html|/)?\z", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    labelled_pages = Lookup(aggregate_labels_by_document(labels, "bad")).attach(
        pages.select("url", doc_id), ["doc_id"], "inner"
    )
    return classify_urls(
        pages, labelled_pages.selectExpr("url", "label AS bad"), URL_RULES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, using a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~QUALITY_HOLDOUT.holds()),
    )
    return score_quality(docs, model).select(
        "doc_id", QUALITY_HOLDOUT.holds().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules calibrated for its language."""
    evaluated_df = evaluate_quality_rules(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *metric_cols, "base_failed", "kept", "level")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and where each document contains a benchmark passage."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 16).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", rendezvous_shard("doc_id", SHARDS + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model trained without the holdout labels."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", TOXICITY_HOLDOUT.holds().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, with ``kept`` set where its id equals the component id."""
    assignments = find_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return assignments.withColumn("kept", expr("doc_id <=> component_id"))
