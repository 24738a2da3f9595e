import math
import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows
from tillroll.llm import elias_fano, encoding
from tillroll.llm.queries import TOKENIZER_FILE, token_offsets
from tillroll.llm.token_files import read_token_files, write_token_files

BY_WORD, BY_BYTE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in (TOKENIZER_FILE, "byte_bpe_50k.json")
)


def encode_reference_ids(tokenizer_file, texts, end_id):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoded.ids, end_id) for encoded in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 700, 2**40]), min_size=1, max_size=30),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert (
        elias_fano.EliasFano(elias_fano.encode(values)).select(start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < math.log2(1000) + 2.2
    with pytest.raises(ValueError):
        elias_fano.encode(values[::-1])


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 20)
    parts = [*" \t\n\x0b\x1c\x85\u00a0\u0301eΣİ1.😀", "'s", "'", "the", "<|endoftext|>"]
    texts = [
        "".join(np.random.default_rng(seed).choice(parts, seed % 30))
        for seed in range(600)
    ]
    with open(BY_WORD, encoding="utf-8") as config_file:
        encoder = encoding.Encoder(config_file.read())
    actual = [
        (*token_ids, 1)
        for start in range(0, 600, 50)
        for token_ids in encoder.encode(pa.array(texts)[start : start + 50]).runs()
    ]
    assert actual == encode_reference_ids(BY_WORD, texts, 1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("tokenizer_file", "end_id"), [(BY_WORD, 1), (BY_BYTE, 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, end_id
):
    write_token_files(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        str(tmp_path),
        tokenizer_file,
        end_id,
        500,
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, encode_reference_ids(tokenizer_file, texts, end_id))
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ) == Counter(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_reads_only_requested_document_range(spark, tmp_path):
    docs_df = create_documents_df(
        spark, make_document_rows(generate_text(seed, 20) for seed in range(1500))
    )
    write_token_files(docs_df, str(tmp_path), BY_WORD, 1, segment_bytes=100_000)
    all_rows = collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), between=(300, 900)))
        == all_rows[300:901]
    )
    boundaries = pq.read_table(tmp_path / "segments")["boundaries"].to_pylist()
    assert len(boundaries) > 1 and sum(map(len, boundaries)) < 1.2 * len(all_rows)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), BY_WORD, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_offsets_match_reference_tokenizer(spark, small_tables):
    doc_ids, texts = zip(
        *sorted(read_parquet_rows(small_tables, "documents", "doc_id", "text"))
    )
    encoded_docs = encode_reference_ids(BY_WORD, texts, 1)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded_docs]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert collect_sorted_rows(token_offsets(spark, small_tables)) == list(expected)
