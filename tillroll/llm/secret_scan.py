"""Detect credentials in text by pattern matching and by estimating the strength of values in credential contexts."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.guess_cost import COMMON_WORDS, GuessModel
from tillroll.llm.workers import apply_text_udf

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII

# Maps each kind of secret to (pattern, minimum capture group length). The reported span is the full match.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

_KEYWORD_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`]*[^\s"'`,;.]))"""

# Credential contexts: an assignment to a sensitive name, a sentence, a command-line option, a header or a URL.
_CONTEXT_PATTERN = re.compile(
    rf"""(?:(?:{_KEYWORD_PATTERN})["']?[ \t]*(?::=|=>|[:=])[ \t]*|password is:? |--(?:{_KEYWORD_PATTERN}) |authorization: *bearer )"""
    rf"""{_VALUE_PATTERN}|://[^\s/:@]*:([^\s/@]+)@""",
    _IGNORE_CASE_FLAGS,
)

# Variables, template fields and function calls reference a credential but are not secrets themselves.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|%\w+%|[a-z_.]+[(\[](?:.*[)\]])?", re.ASCII
)

# Texts that fail this prefilter contain no spans. Arrow runs it as an automaton, so most texts never reach Python.
_PREFILTER_PATTERN = (
    rf"(?i:{_KEYWORD_PATTERN}|bearer)|AKIA|[0-9a-f]{{32}}|://[^/:@]*:[^/@]+@"
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "guess_bits": pa.float64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame, min_bits: float = 40, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add or replace ``secrets``, an array of spans with ``kind``, ``start``, ``end`` and ``guess_bits``.

    The kinds in ``SECRET_PATTERNS`` are detected by regex, with leftmost, non-overlapping matches per kind; an
    ``assign`` span runs from the name to the end of the value. A ``strong`` span is a value in a credential context
    that takes at least ``2 ** min_bits`` guesses, even for an attacker who tries ``words``, dates, repeats and
    keyboard walks first. This distinguishes real passwords from ``changeme123``.

    Offsets are in code points, ``end`` is exclusive, and spans are ordered by start, then by kind as listed. Null
    or empty texts have no spans. Rows are scanned independently, without a shuffle.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(GuessModel(words))
    return_type = (
        "array<struct<kind: string, start: long, end: long, guess_bits: double>>"
    )
    return docs.withColumn(
        "secrets",
        apply_text_udf(
            spark,
            lambda texts: _scan(texts, broadcast_model.value, min_bits),
            return_type,
        ),
    )


def _scan(texts: pa.Array, model: GuessModel, min_bits: float) -> pa.Array:
    prefilter_results = enumerate(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    )
    return pa.array(
        [
            (
                _find_secret_spans(texts[index].as_py(), model, min_bits)
                if is_candidate
                else []
            )
            for index, is_candidate in prefilter_results
        ],
        _SPANS_TYPE,
    )


def _find_secret_spans(
    text: str, model: GuessModel, min_bits: float
) -> list[tuple[str, int, int, float | None]]:
    spans = [
        (kind, *match.span(), None)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for match in _CONTEXT_PATTERN.finditer(text):
        value = match[match.lastindex]
        if (
            not _PLACEHOLDER_PATTERN.fullmatch(value)
            and (bits := model.bits(value)) >= min_bits
        ):
            spans.append(("strong", *match.span(match.lastindex), bits))
    return sorted(spans, key=lambda span: span[1])
