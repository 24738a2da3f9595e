"""Assemble multiline CSV records in parallel, with any number of tasks per file.

A record spans multiple lines if one line ends inside a quoted field, a later line completes the record, and the
quoting is valid throughout. Every other line is its own record, so a stray quote never consumes later lines.

Files are split by size like any text input, and each task assembles the records within its chunk (the ``piece``
column). A task cannot know whether its chunk starts mid-record, so it numbers its rows for both cases. One summary
row per chunk then determines which case applies, and only the fragments of records that cross a boundary are
shuffled for reassembly.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    when,
    zeroifnull,
)

from tillroll.functions.csv_fields import CLOSING_LINE, CONTINUATION_LINE, OPENING_LINE
from tillroll.operators.skew import ensure_min_parallelism
from tillroll.shipping import distribute_library
from tillroll.sources.deliveries import relative_file_path
from tillroll.workspace import materialize

# A task holds one chunk in memory: its split, or this many bytes of an unsplittable file. Does not affect results.
CHUNK_BYTES = 128 << 20

# The row's record index within the chunk, whether that record spans several rows, and the index of the record
# whose quote is still open at the end of the chunk.
_PARSE_STATE_TYPE = "struct<record: long, is_part: boolean, left_open: long>"

_FRAGMENT_SCHEMA = (
    "piece struct<file: string, split: long, turn: long>, row long, text binary, can_close boolean,"
    f" fresh {_PARSE_STATE_TYPE}, continued {_PARSE_STATE_TYPE}"
)


def assemble_records(
    lines: DataFrame, source: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert a text scan of ``source`` to ``file_name, record_no, raw_record``. Records may be of any length."""
    distribute_library(lines.sparkSession)
    split_lines = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("text"),
    )
    fragments = materialize(
        split_lines.mapInArrow(
            lambda batches: map(
                _build_record_fragments, _iter_chunks(batches, chunk_bytes)
            ),
            _FRAGMENT_SCHEMA,
        )
    )
    file_name = relative_file_path(lines.sparkSession, source, "piece.file")
    # Safe to broadcast: about one row per split, and Spark already lists every split to plan the scan.
    chunks = broadcast(
        materialize(
            _resolve_chunk_boundaries(fragments).withColumn("file_name", file_name)
        )
    )

    def assign_record_numbers(df: DataFrame) -> DataFrame:
        resolved = df.join(chunks, "piece").withColumn(
            "reading", expr("IF(continues, continued, fresh)")
        )
        return resolved.selectExpr(
            "file_name",
            "records_before + least(reading.record, crossing) AS record_no",
            "reading.is_part OR reading.record < 0 OR (reading.record >= crossing) <=> true AS is_part",
            "struct(piece.split, piece.turn, row) AS place",
            "text",
        )

    complete_records = (
        assign_record_numbers(ensure_min_parallelism(fragments))
        .filter("NOT is_part")
        .select("file_name", "record_no", "text")
    )
    grouped_fragments = (
        assign_record_numbers(fragments)
        .filter("is_part")
        .groupBy("file_name", "record_no")
    )
    records = complete_records.union(
        grouped_fragments.agg(
            expr("listagg(text, X'0A') WITHIN GROUP (ORDER BY place)")
        )
    )
    strip_cr_sql = "IF(endswith(text, X'0D'), substr(text, 1, length(text) - 1), text)"
    return records.selectExpr("file_name", "record_no", f"{strip_cr_sql} AS raw_record")


def _resolve_chunk_boundaries(fragments: DataFrame) -> DataFrame:
    """Return each chunk's boundary state and record offset.

    ``continues`` is true if the chunk starts mid-record, ``crossing`` is the record that starts in it and extends
    into the next chunk, and ``records_before`` counts the records that start in the file's earlier chunks.

    Most chunks end in the same quote state regardless of their initial state. The rest propagate or invert it.
    """
    chunks = fragments.groupBy(
        "piece",
        "can_close",
        expr("fresh.left_open AS fresh_open"),
        expr("continued.left_open AS continued_open"),
    ).agg(
        F.max("fresh.record").alias("fresh_last"),
        F.max("continued.record").alias("continued_last"),
    )
    file_window = Window.partitionBy("piece.file").orderBy("piece")
    opens_quote = expr("fresh_open IS NOT NULL")
    stays_open = expr("can_close IS NULL OR continued_open IS NOT NULL")
    last_known_state = last(
        when(opens_quote == stays_open, opens_quote.cast("int") + col("flips")),
        ignorenulls=True,
    ).over(file_window)
    next_can_close = last("can_close", ignorenulls=True).over(
        file_window.orderBy(desc("piece"))
    )
    unclosed_record = expr("IF(continues, continued_open, fresh_open)")
    return (
        chunks.withColumn(
            "flips", count_if(opens_quote & ~stays_open).over(file_window)
        )
        .withColumn("ends_open", (zeroifnull(last_known_state) + col("flips")) % 2 == 1)
        .withColumn(
            "continues",
            (lag("ends_open").over(file_window) & next_can_close).eqNullSafe(True),
        )
        .withColumn(
            "crossing", when(lead("continues").over(file_window), unclosed_record)
        )
        .withColumn(
            "records",
            expr("coalesce(crossing, IF(continues, continued_last, fresh_last)) + 1"),
        )
        .withColumn(
            "records_before", F.sum("records").over(file_window) - col("records")
        )
        .select("piece", "continues", "crossing", "records_before")
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[dict, pa.Array]]:
    """Group a task's lines into chunks keyed by file, split and sequence number (``turn``) within the split."""

    def iter_slices() -> Iterator[tuple[dict, pa.Array]]:
        bytes_read = 0
        for batch in batches:
            split_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "split")
                )
            )
            offsets = [
                0,
                *(index + 1 for index in pc.indices_nonzero(split_changed).to_pylist()),
                len(batch),
            ]
            for start, end in zip(offsets, offsets[1:]):
                split_key = {
                    name: batch[name][start].as_py() for name in ("file", "split")
                }
                lines = batch["text"][start:end].cast(pa.large_binary())
                yield split_key | {"turn": bytes_read // chunk_bytes}, lines
                bytes_read += lines.nbytes

    for chunk_key, group in groupby(iter_slices(), itemgetter(0)):
        yield chunk_key, pa.concat_arrays([lines for _, lines in group])


def _build_record_fragments(piece_and_lines: tuple[dict, pa.Array]) -> pa.RecordBatch:
    """Return one row per run of lines that share a record whether or not the chunk starts mid-record."""
    chunk_key, lines = piece_and_lines
    quote_indices = pc.indices_nonzero(
        pc.invert(pc.match_substring_regex(lines, CONTINUATION_LINE))
    )
    matches = (
        pc.match_substring_regex(lines.take(quote_indices), pattern).to_pylist()
        for pattern in (OPENING_LINE, CLOSING_LINE)
    )
    quote_lines = list(zip(quote_indices.to_pylist(), *matches))
    parse_states = {
        "fresh": _find_record_starts(len(lines), quote_lines, None),
        "continued": _find_record_starts(len(lines), quote_lines, -1),
    }
    offsets = np.union1d(
        0, np.flatnonzero(parse_states["fresh"][0] | parse_states["continued"][0])
    )
    fragments = pa.LargeListArray.from_arrays(np.append(offsets, len(lines)), lines)
    columns = {
        "piece": pa.repeat(chunk_key, len(offsets)),
        "row": offsets,
        "text": pc.binary_join(fragments, pa.scalar(b"\n", pa.large_binary())).cast(
            pa.binary()
        ),
        "can_close": pa.repeat(
            pa.scalar(quote_lines[0][2] if quote_lines else None, pa.bool_()),
            len(offsets),
        ),
    }
    for name, (is_start, open_quote_line) in parse_states.items():
        record_indices = np.cumsum(is_start) - 1
        unclosed_record = pa.scalar(
            None if open_quote_line in (None, -1) else record_indices[open_quote_line],
            pa.int64(),
        )
        is_partial = ~is_start[offsets] | np.append(~is_start[offsets[1:]], False)
        fields = {
            "record": record_indices[offsets],
            "is_part": is_partial,
            "left_open": pa.repeat(unclosed_record, len(offsets)),
        }
        columns[name] = pa.record_batch(fields).to_struct_array()
    return pa.record_batch(columns)


def _find_record_starts(
    num_lines: int,
    quote_lines: list[tuple[int, bool, bool]],
    open_quote_line: int | None,
) -> tuple[np.ndarray, int | None]:
    """Return a mask of the lines that start a record, and the line whose quote is still open at the end.

    ``quote_lines`` holds ``(line_index, can_open, can_close)`` for each line with an unescaped quote. The flags
    indicate whether the line can open or close a multiline record.
    """
    is_start = np.full(num_lines, open_quote_line is None or bool(quote_lines))
    for line_index, can_open, can_close in quote_lines:
        if can_close and open_quote_line is not None:
            is_start[open_quote_line + 1 : line_index + 1], open_quote_line = (
                False,
                None,
            )
        else:
            open_quote_line = line_index if can_open else None
    return is_start, open_quote_line
