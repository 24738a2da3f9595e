"""Language-agnostic, surface-level numeric features computed over a full text."""

import string

import numpy as np
import pyarrow as pa

from tillroll.llm.words import (
    RaggedArray,
    sort_and_deduplicate_segments,
    tokenize_whitespace,
    encode_texts,
    hash_windows,
)

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:!?'\"()-",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "log_longest_word",
    "short_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_trigram_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. An empty text yields all zeros."""
    byte_counts = np.array(
        [
            np.bincount(text_bytes[:-1], minlength=256)
            for text_bytes in encode_texts(texts).runs()
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    byte_frequencies = byte_counts / n_bytes[:, None]
    words = tokenize_whitespace(texts)
    hashes, n_words = words.hashes, words.hashes.sizes

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return RaggedArray(values, hashes.offsets).reduce(
            np.add, np.int64
        ) / np.maximum(n_words, 1)

    matches_next_word = (hashes.values == np.roll(hashes.values, -1)) & (
        hashes.room() > 1
    )
    trigrams = [
        segment[:-2]
        for segment in RaggedArray(
            hash_windows(hashes.values, range(3)), hashes.offsets
        ).runs()
    ]
    return np.column_stack(
        [
            *(
                byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
                for byte_class in _BYTE_CLASSES.values()
            ),
            -(
                byte_frequencies * np.log2(np.where(byte_counts, byte_frequencies, 1))
            ).sum(axis=1),
            np.log1p(n_words),
            average_over_words(words.lengths),
            np.log1p(RaggedArray(words.lengths, hashes.offsets).reduce(np.maximum)),
            average_over_words(words.lengths <= 3),
            average_over_words(matches_next_word),
            sort_and_deduplicate_segments(hashes.runs()).sizes / np.maximum(n_words, 1),
            sort_and_deduplicate_segments(trigrams).sizes / np.maximum(n_words - 2, 1),
        ]
    )
