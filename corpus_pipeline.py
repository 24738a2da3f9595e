"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs``, and reads any labelled examples or benchmark
data from the data directory. All stages preserve the columns of ``docs``; the last adds ``shard`` and ``slot``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import decontaminate
from tillroll.llm.mixing import assign_cyclic_weights, mix_sources
from tillroll.llm.near_duplicates import remove_near_duplicates
from tillroll.llm.queries import (
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_corpus_toxicity_model,
)
from tillroll.llm.sharding import assign_shards, write_shards
from tillroll.llm.toxicity import remove_toxic
from tillroll.session import build_session
from tillroll.workspace import create_temp_output_path, scratch


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return remove_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest ID in each group.

    Documents with no words are always kept.
    """
    return remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so that every source, including null, meets its target word share."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard based on its ID and a unique slot within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        path = create_temp_output_path(spark)
        with scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
