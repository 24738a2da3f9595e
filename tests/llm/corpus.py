"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    "row",
    "Row_",
    "tie",
    "size",
    "copies",
    "node",
    "score",
    "label",
    "words",
    "_text",
    "_salt",
    "piece",
    "shift",
    "kept",
    "level",
    "site",
    "secrets",
    "toxic",
    "quality",
    "column_0",
    "a.b",
    "back`tick",
)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def number_to_word(number):
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(number)
    )


def replace_words(text, positions, prefix="other"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def make_document_rows(texts):
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "one two",
    "ÄÖ ß İ Σ\u00a0e\u0301 \u0301 😀 漢字。\u2028x\x1cy\x85z\x00",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "ha " * 5000,
    "x" * 70_000,
    generate_text("long", 60_000),
]

# Covers null and duplicate IDs, duplicate rows, minimum and maximum IDs, and nulls in the other columns.
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    (None, generate_text("first without id", 30), None, None),
    (None, generate_text("second without id", 30), "en", None),
    (None, None, None, None),
    (40, generate_text("one id", 30), "de", "Books"),
    (40, generate_text("two texts", 30), "de", "Books"),
    *[(41, generate_text("thrice", 30), "fr", "ébooks")] * 3,
    (-(2**63), generate_text("least", 30), "en", "web"),
    (2**63 - 1, generate_text("least", 30), "en", "web"),
]


def create_documents_df(spark, rows, clashing=False):
    docs = frame(spark, DOCUMENTS_SCHEMA, rows)
    if clashing:
        extra_columns = (
            f"map('k', 1) AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMNS
        )
        docs = docs.selectExpr("*", *extra_columns)
    return docs


def collect_row_counts(df, *columns):
    """Collect the given columns (the document columns by default) into a Counter of row tuples."""
    return Counter(
        tuple(row)
        for row in df.select(*columns or ("doc_id", "text", "lang", "source")).collect()
    )


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
