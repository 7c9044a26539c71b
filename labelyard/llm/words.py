"""The words of a batch of texts as 64-bit hashes, cut straight from its UTF-8 bytes in a task.

Two different words share a hash with a chance of 2^-64, which the operators treat as never.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Text that is cut at a time. Its arrays then stay in the processor's cache.
_SLICE_BYTES = 2**19

# Words are read eight bytes at a time, so every text is followed by as many blanks.
_PADDING = " " * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every run of `width` consecutive words."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for shift in range(1, width):
        windows = windows * _HASH_BASE + hashes[shift : shift + count]
    return windows


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """View the eight bytes from every place of `data` as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words(NamedTuple):
    """The words of several texts, end to end. Text i has those from `bounds[i]` to the next."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def by_text(self) -> Iterator[slice]:
        """Yield the place of each text's words."""
        return (slice(*ends) for ends in pairwise(self.bounds.tolist()))

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return a hash of the first `n_bytes`, at most 8, of every word."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return mix64(_uint64_windows(self.data)[self.starts] & _LOW_BYTE_MASKS[lengths])

    def spans(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return where each word of one text starts and ends, in code points from 0."""
        first, last = self.text_starts[text : text + 2]
        own = slice(*self.bounds[text : text + 2])
        code_point = np.cumsum(self.data[first:last] & 0xC0 != 0x80) - 1
        return code_point[self.starts[own] - first], code_point[self.ends[own] - first]


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    eights = _uint64_windows(data)
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    word = np.repeat(long, n_more)
    firsts = np.cumsum(n_more) - n_more
    skipped = 8 * (np.arange(len(word)) - np.repeat(firsts, n_more) + 1)
    pieces = (
        eights[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(mix64(pieces) + skipped.view(np.uint64)), firsts
    )
    return mix64(hashes + lengths.view(np.uint64))


def _tokenize(texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray]) -> Words:
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", _PADDING
    )
    _, offsets, values = padded.buffers()
    text_starts = np.frombuffer(offsets, np.int32, len(padded) + 1)
    data = np.frombuffer(values, np.uint8, text_starts[-1])
    edges = np.flatnonzero(np.diff(in_word(data), prepend=False))
    starts, ends = edges.reshape(-1, 2).T.copy()
    hashes = _hash_bytes(data, starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, text_starts), data, text_starts, starts, ends
    )


def _is_not_blank(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    found = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # Beyond ASCII, punctuation lies in U+0080-00BF, U+2000-2BFF and U+3000-303F.
    leads = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    lead, second = data[leads], data[leads + 1]
    wide = ((lead == 0xE2) & (second < 0xB0)) | ((lead == 0xE3) & (second == 0x80))
    found[leads[lead == 0xC2, None] + np.arange(2)] = False
    found[leads[wide, None] + np.arange(3)] = False
    return found


def spaced_words(texts: pa.Array) -> Words:
    """Cut texts at ASCII white space and lower-case A to Z. Punctuation stays with its word."""
    return _tokenize(pc.ascii_lower(texts), _is_not_blank)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Cut texts into lower-cased runs of letters and digits, so that punctuation hides nothing."""
    return _tokenize(pc.utf8_lower(texts), _is_letter_or_digit)


def slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Divide a batch into stretches of whole texts, to bound the memory for working on them."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    number = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    cuts = [*np.flatnonzero(np.diff(number, prepend=-1)), len(texts)]
    return (texts[start:end] for start, end in pairwise(cuts))


def map_texts(
    describe: Callable[[pa.Array], Iterable], result_type: str, name: str
) -> Column:
    """Apply `describe`, which gives one value for each text of a slice, to the column `text`.

    Bytes that aren't valid UTF-8 arrive as replacement characters.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(list(describe(part)), arrow_type) for part in slice_batch(texts)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    apply.__name__ = name
    return arrow_udf(apply, spark_type)(make_valid_utf8(col("text").cast("string")))
