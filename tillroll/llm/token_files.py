"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is split at document boundaries into segments, stored as the rows of ``<path>/segments``:

    part, offset      the partition that wrote the segment, and the segment's token offset within that partition
    first_id, last_id the segment's document id range, used for data skipping
    doc_ids           the segment's document ids, in order
    id_bytes, ids     the concatenated token ids, as little-endian unsigned integers of 2 or 4 bytes
    boundaries        each document's start offset, plus the final end offset; see ``elias_fano``

``<path>/parts`` holds each partition's global offset, ``part_start``, and is written last. Parquet is only the
container: Spark commits it on any file system, so a lost executor cannot leave a partial file behind.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, spark_partition_id

from tillroll.llm import elias_fano
from tillroll.llm.encoding import shared_encoder
from tillroll.llm.rows import sort_with_tiebreaker
from tillroll.llm.workers import map_text_partitions, sanitize_text
from tillroll.shipping import distribute_library

_SEGMENT_SCHEMA = (
    "part int, offset long, first_id long, last_id long, doc_ids array<long>, id_bytes int, ids binary,"
    " boundaries binary"
)

# Small row groups keep reader memory low and let predicate pushdown skip most of a file.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    segment_bytes: int = 1 << 20,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate ids are all
    written, with the text as the tiebreaker. Each segment covers about ``segment_bytes`` of text.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sorted_df = sort_with_tiebreaker(
        docs.select(col("doc_id").cast("long"), "text"), asc_nulls_last("doc_id")
    )
    texts_df = sorted_df.select(
        spark_partition_id().alias("part"), "doc_id", sanitize_text().alias("text")
    )
    segments_df = map_text_partitions(
        texts_df,
        partial(_pack_segments, definition, end_id),
        f"{_SEGMENT_SCHEMA}, size long",
        segment_bytes,
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    sizes_df = (
        spark.read.schema("part int, size long")
        .parquet(f"{path}/segments")
        .groupBy("part")
        .sum("size")
    )
    part_start = F.sum("sum(size)").over(Window.orderBy("part")) - col("sum(size)")
    sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document, with ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per id: ``numpy.frombuffer(ids, "<u4")``. If ``between`` is
    given, only documents in that inclusive id range are decoded, and only their segments are read.
    """
    distribute_library(spark)
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    if between is not None:
        segments_df = segments_df.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    # Small enough to broadcast: one row per written partition.
    parts_df = broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    )
    unpack = partial(_unpack_segments, between)
    return segments_df.join(parts_df, "part").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def _pack_segments(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        encoder = shared_encoder(definition.value)
        id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        encoded = encoder.encode(batch["text"])
        token_ids = np.insert(
            encoded.values.astype(f"<u{id_bytes}"), encoded.offsets[1:], end_id
        )
        doc_ids = batch["doc_id"].drop_null() or batch["doc_id"]
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "id_bytes": pa.array([id_bytes], pa.int32()),
                "ids": [token_ids.tobytes()],
                "boundaries": [
                    elias_fano.encode(encoded.offsets + np.arange(len(batch) + 1))
                ],
                "size": [len(token_ids)],
            }
        )
        offset += len(token_ids)


def _unpack_segments(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        doc_ids = pa.array(segment["doc_ids"], pa.int64())
        lo, hi = 0, len(doc_ids)
        if between is not None:
            non_null_ids = doc_ids.drop_null().to_numpy()
            lo = int(non_null_ids.searchsorted(between[0]))
            hi = int(non_null_ids.searchsorted(between[1], "right"))
        if lo >= hi:
            continue
        bounds = elias_fano.EliasFano(segment["boundaries"]).select(lo, hi + 1)
        token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[lo:hi],
                "start": segment["part_start"] + segment["offset"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [
                    token_ids[start:stop].astype("<u4").tobytes()
                    for start, stop in zip(bounds, bounds[1:])
                ],
            }
        )
