"""All passwords, keys and tokens in this file are fake test data."""

import hashlib
import random
import re
from functools import cache

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
)
from tests.support import collect_sorted_rows, write_parquet
from tillroll.llm.guess_cost import GuessModel
from tillroll.llm.queries import secret_spans
from tillroll.llm.secret_scan import scan_secrets

MODEL = GuessModel()


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P4ssw0rd", ["word"]),
        ("dragon19.07.1984", ["word", "date"]),
        ("xq7xq7xq7xq7", ["repeat"]),
        ("zxcvbnm", ["walk"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("your_api_key", ["word", "separator", "word", "separator", "word"]),
        ("monkeyJ8#vQ2024", ["word", "brute", "date"]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, kinds):
    segments = MODEL.segment(value)
    assert [segment.kind for segment in segments] == kinds
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize("seed", range(25))
def test_segmentation_minimizes_guess_cost(seed):
    parts = ["pass", "word", "1999", "asd", "aaa", "Q", "_", "7", "İ", "0101"]
    value = "".join(random.Random(seed).choices(parts, k=4))
    candidates = list(MODEL.pieces(value))

    @cache
    def enumerate_costs(start):
        next_segments = [segment for segment in candidates if segment.start == start]
        return {
            segment.bits + suffix_cost
            for segment in next_segments
            for suffix_cost in enumerate_costs(segment.end)
        } or {0.0}

    assert MODEL.bits(value) == pytest.approx(min(enumerate_costs(0)))


def test_distinguishes_strong_secrets_from_placeholders(spark):
    strong_secrets = {
        "db_pwd: 'k9#Lm2!vQz7'": "k9#Lm2!vQz7",
        "😀 the password is Tr0ub4dor&3xK.": "Tr0ub4dor&3xK",
        "postgres://app:v8Jq2LmZp4Xw@db.example.com/x": "v8Jq2LmZp4Xw",
        "Authorization: Bearer u7Gk2PzqL9wVx3": "u7Gk2PzqL9wVx3",
        "run --password j4Hs9Kq2Lz8W now": "j4Hs9Kq2Lz8W",
    }
    negative_cases = [
        "password = changeme123",
        "api_key: YOUR_API_KEY_HERE",
        "token=xxxxxxxxxxxxxxxxxxxxxxxx",
        "secret: ${VAULT_DB_SECRET_NAME}",
        "pwd = os.environ['DB_PASSWORD']",
        "passwd=qwertyuiop2024",
        "no name before k9#Lm2!vQz7",
    ]
    detected = {
        row.text: row.text[span.start : span.end]
        for row in scan_secrets(
            create_documents_df(
                spark, make_document_rows([*strong_secrets, *negative_cases])
            )
        ).collect()
        for span in row.secrets
        if span.kind == "strong"
    }
    assert detected == strong_secrets


def find_regex_spans(text):
    keyword_pattern = r"(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_pattern_based_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "ToKen",
        "to\u212aen",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "Z9Z9Z9",
        "0123456789abcdef",
        "a1",
    ]
    texts = [
        None,
        "",
        *("".join(random.Random(seed).choices(parts, k=60)) for seed in range(300)),
    ]
    write_parquet(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, make_document_rows(texts)
    )
    rows = collect_sorted_rows(secret_spans(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected = find_regex_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("strong")
        ] == expected
    assert all(any(row[column_index] for row in rows) for column_index in (1, 2, 3))


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    expected = {
        "😀 PassWord = 'changeme'": (1, 0, 0, "assign:2:22"),
        "password = 1234567": (0, 0, 0, ""),
        "token=" + "a" * 32: (1, 0, 1, "assign:0:38,hex:6:38"),
        "secret:AKIA" + "A" * 12: (1, 1, 0, "assign:0:23,access:7:23"),
        "0" * 31 + "apikey=changeme": (1, 0, 1, "hex:0:32,assign:31:46"),
    }
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        make_document_rows(list(expected)),
    )
    actual = [
        row[1:5] for row in collect_sorted_rows(secret_spans(spark, str(tmp_path)))
    ]
    assert actual == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for *counts, spans in expected.values()
    ]


def test_handles_edge_case_rows_and_very_long_values(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (
            99,
            "x " * 200_000 + "token=" + random.Random(0).randbytes(10_000).hex(),
            None,
            None,
        ),
    ]
    scanned_df = scan_secrets(
        create_documents_df(spark, rows, clashing=True)
    ).selectExpr("size(secrets) AS found")
    assert collect_row_counts(scanned_df, "found") == {
        (0,): len(EDGE_CASE_ROWS),
        (3,): 1,
    }
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
