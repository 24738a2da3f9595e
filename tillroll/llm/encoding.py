"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.words import (
    SPACE,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    tokenize_bytes,
    encode_texts,
)

# The cache takes about 100 MB per Python worker.
_CACHED_WORDS = 1 << 21
_IDS_PER_WORD = 6
_CACHE_ENTRY_DTYPE = np.dtype(
    [("hash", "u8"), ("head", "u8"), ("start", "i4"), ("size", "i4")]
)

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_PROBE_TEXT = " It's  a\ttest,\nof 12 3 . . spaces, e.g., in the U.S.\r\n\n"

_WORDS_PER_CALL = 128


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that discards whitespace encodes each word independently. In that case, ids are cached by the word's
    first eight bytes and 64-bit hash, and only cache misses are tokenized. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id: int = max(vocabulary.values())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self._by_word = self._encodes_alike(probe, probe.split())
        self._stops_stand_apart = self._encodes_alike(
            probe, re.sub("(?<=[A-Za-z])(?=[.,])", " ", probe).split()
        )
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._tokenize(texts.to_pylist())
        if self._filled > _CACHED_WORDS * _IDS_PER_WORD:
            self._forget()
        data, offsets = encode_texts(texts)
        data = np.frombuffer(data.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8)
        if self._stops_stand_apart:
            data, offsets = _insert_space_before_punctuation(data, offsets)
        words = tokenize_bytes(data, offsets)
        hashes = words.hashes.values
        slots = (hashes % np.uint64(_CACHED_WORDS)).view(np.int64)
        entries = self._entries.take(slots)
        cache_misses = np.flatnonzero(
            (entries["hash"] != hashes) | (entries["head"] != words.heads)
        )
        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        uncached_text = (
            data[
                concat_ranges(
                    words.starts[unique_misses], words.lengths[unique_misses] + 1
                )
            ]
            .tobytes()
            .decode()
        )
        new_entries = self._learn(uncached_text.split(" ")[:-1])
        new_entries["hash"], new_entries["head"] = (
            hashes[unique_misses],
            words.heads[unique_misses],
        )
        self._entries[slots[unique_misses]], entries[cache_misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids = self._ids.take(concat_ranges(entries["start"], entries["size"]))
        return RaggedArray(ids, sizes_to_offsets(entries["size"])[words.hashes.offsets])

    def _encodes_alike(self, text: str, pieces: list[str]) -> bool:
        return np.array_equal(
            self._tokenize([text]).values, self._tokenize(pieces).values
        )

    def _forget(self) -> None:
        self._entries = np.zeros(_CACHED_WORDS, _CACHE_ENTRY_DTYPE)
        self._ids, self._filled = np.empty(_CACHED_WORDS * _IDS_PER_WORD, np.uint32), 0

    def _learn(self, words: list[str]) -> np.ndarray:
        """Tokenize uncached words, store their ids, and return cache entries that point to them."""
        entries = np.zeros(len(words), _CACHE_ENTRY_DTYPE)
        word_array = np.array(words, object)
        is_batchable = (
            np.fromiter(map(str.isalpha, words), bool, len(words))
            & self._ends_word.any()
        )
        for mask, tokenize in (
            (is_batchable, self._tokenize_in_bulk),
            (~is_batchable, self._tokenize),
        ):
            ids = tokenize(word_array[mask].tolist())
            entries["start"][mask], entries["size"][mask] = (
                self._filled + ids.offsets[:-1],
                ids.sizes,
            )
            start, self._filled = self._filled, self._filled + len(ids.values)
            if self._filled > len(self._ids):
                self._ids = np.pad(self._ids, (0, self._filled - len(self._ids)))
            self._ids[start : self._filled] = ids.values
        return entries

    def _tokenize_in_bulk(self, words: list[str]) -> RaggedArray:
        """Tokenize alphabetic words in batches, then split on end-of-word tokens, as each such word has exactly one."""
        lines = [
            " ".join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = self._tokenize(lines).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            RaggedArray(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._tokenize(words)
        )

    def _tokenize(self, texts: list[str]) -> RaggedArray:
        ids = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            sizes_to_offsets(list(map(len, ids))),
        )


def _insert_space_before_punctuation(
    data: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    """Separate commas and periods from a preceding letter, so a word is cached once instead of three times."""
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[
        np.isin(data[positions - 1], list(string.ascii_letters.encode()))
    ]
    return RaggedArray(
        np.insert(data, positions, SPACE), offsets + np.searchsorted(positions, offsets)
    )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, reusing it and its word cache across a worker's tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
