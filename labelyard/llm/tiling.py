"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

_PRIME, _BASE = 2**61 - 1, 1_000_003

# The search length starts here and is halved on each pass, down to the minimum match length.
_INITIAL_SEARCH_LENGTH = 32


def _rolling_hashes(words: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rolling hash of every window of `length` unmarked words."""
    base_power = pow(_BASE, length, _PRIME)
    window_hash = run_length = 0
    for index, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_word = words[index - length] if run_length > length else 0
        window_hash = (window_hash * _BASE + word - base_power * outgoing_word) % _PRIME
        if run_length >= length:
            yield index - length + 1, window_hash


def _find_maximal_matches(
    pattern: list, text: list, length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-size, pattern start, text start) for unmarked matches of at least `length` words."""

    def words_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(pattern)
            and 0 <= j < len(text)
            and pattern[i] == text[j] is not None
        )

    starts_by_hash = defaultdict(list)
    for i, window_hash in _rolling_hashes(pattern, length):
        starts_by_hash[window_hash].append(i)
    for j, window_hash in _rolling_hashes(text, length) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if not words_match(i - 1, j - 1):
                size = 0
                while words_match(i + size, j + size):
                    size += 1
                if size >= length:
                    yield -size, i, j


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Cover `pattern` with matches from `text`, longest first, with no overlaps in either.

    Returns (pattern start, text start, size) for each tile of at least `min_match` words. Ties are
    broken by the earliest position in `pattern`, and then in `text`. None never matches.
    """
    # A word is marked by replacing it with None.
    pattern, text, tiles = list(pattern), list(text), []
    length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        matches = sorted(_find_maximal_matches(pattern, text, length))
        while matches:
            neg_size, i, j = heapq.heappop(matches)
            size = -neg_size
            unmarked = [
                None not in pair
                for pair in zip(pattern[i : i + size], text[j : j + size])
            ]
            if all(unmarked):
                pattern[i : i + size] = text[j : j + size] = [None] * size
                tiles.append((i, j, size))
                continue
            # The match overlaps an existing tile. Requeue its unmarked runs that are long enough.
            for is_unmarked, run in groupby(unmarked):
                size = len(list(run))
                if is_unmarked and size >= length:
                    heapq.heappush(matches, (-size, i, j))
                i, j = i + size, j + size
        if length == min_match:
            return sorted(tiles)
        length = max(length // 2, min_match)
