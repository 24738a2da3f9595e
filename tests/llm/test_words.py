import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillroll.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tillroll.llm.workers import slice_by_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb \n\x00é\u00a0", max_size=40), min_size=2, max_size=6))
def test_hashes_match_iff_normalized_words_match(texts):
    hashes = tokenize_whitespace(pa.array(texts)[1:]).hashes
    words_per_text = [split_words(text.replace("A", "a")) for text in texts[1:]]
    assert hashes.sizes.tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(sum(words_per_text, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_words_are_hashed_without_truncation():
    words = [
        "a" * 99 + "b",
        "a" * 100,
        "b" + "a" * 99,
        "12345678" + "a" * 8 + "b" * 8,
        "12345678" + "b" * 8 + "a" * 8,
    ]
    assert len(set(tokenize_whitespace(pa.array(words)).hashes.values)) == len(words)


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    plain, punctuated = tokenize_alphanumeric(
        pa.array(["élan it s 42 日本", "«ÉLAN»—It’s\u00a0(42), 日本。"])
    ).hashes.runs()
    assert plain.tolist() == punctuated.tolist()


def test_slice_by_bytes_covers_batch_and_splits_after_oversized_text():
    assert slice_by_bytes(pa.array(["ab", "", "c" * 20, "d", "e", ""]), 8) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
