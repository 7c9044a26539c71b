"""Tests that byte-level tokenization and hashing match a string-based reference."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from labelyard.llm.words import tokenize_alphanumeric, slice_batch, spaced_words
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text("aaabAÉé9 \n\x00.—\u00a0。語", max_size=60), min_size=1
)


def _assert_same_words(tokens, expected: list[list[str]]) -> None:
    assert [len(tokens.hashes[span]) for span in tokens.by_text()] == list(
        map(len, expected)
    )
    pairs = set(zip(tokens.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@given(TEXTS)
def test_whitespace_token_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [split_words(lower_ascii(text or "")) for text in texts]
    _assert_same_words(spaced_words(pa.array(["x", *texts], pa.string())[1:]), expected)


@given(TEXTS)
def test_alphanumeric_tokens_have_correct_spans(texts):
    tokens = tokenize_alphanumeric(pa.array(texts, pa.large_string()))
    _assert_same_words(
        tokens, [re.findall(r"\w+", (text or "").lower()) for text in texts]
    )
    for index, text in enumerate(texts):
        expected = [match.span() for match in re.finditer(r"\w+", text or "")]
        assert list(zip(*tokens.spans(index))) == expected


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 41)
    ]
    assert len(set(spaced_words(pa.array(words)).hashes)) == len(words)


def test_slice_batch_preserves_whole_texts_and_order():
    texts = ["a" * 400_000, None, "b" * 2_000_000, "", "c"]
    chunks = [chunk.to_pylist() for chunk in slice_batch(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts
    assert not list(slice_batch(pa.array([], pa.string())))
