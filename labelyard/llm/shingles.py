"""Word shingle sets and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from labelyard.llm.words import (
    distinct,
    mix64,
    slice_batch,
    spaced_words,
    window_hashes,
)

# Number of one-byte tokens in a b-bit MinHash signature (Li and König, 2010).
SIGNATURE_SIZE = 256

# Shingle hashes are already uniform, so multiplying by an odd number acts as a random permutation.
_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)

# Permute this many shingles at a time so the products fit in the CPU cache.
_SHINGLES_PER_BATCH = 256


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct shingles of `width` words.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    for words in map(spaced_words, slice_batch(texts)):
        for text_span in words.by_text():
            hashes = words.hashes[text_span]
            yield distinct(window_hashes(hashes, min(width, max(len(hashes), 1))))


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return a set's signature. Two sets' tokens match with probability >= Jaccard similarity."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    min_hashes = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        products = values[start : start + _SHINGLES_PER_BATCH] * _MULTIPLIERS
        np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
    return (min_hashes * _MULTIPLIERS >> np.uint32(24)).astype(np.uint8)


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching tokens between signatures, row by row."""
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)
