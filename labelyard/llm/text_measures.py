"""Text statistics, implemented as built-in expressions that cost at most O(n log n)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labelyard.llm.columns import WORD_PATTERN, bind

# Number of words in the n-grams used to detect repetition within a text.
_NGRAM_SIZE = 5


def split_words(text: Column) -> Column:
    """Split the text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return bind(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _repeated_ngram_starts(ordered: Column) -> Column:
    """Return the ascending start offsets of the duplicate n-grams in a sorted array."""

    def equals_neighbour(ngram: Column, index: Column) -> Column:
        return ngram["words"].isin(
            *[get(ordered, index + offset)["words"] for offset in (-1, 1)]
        )

    return sort_array(F.filter(ordered, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_NGRAM_SIZE)),
    )
    return aggregate(increments, lit(0), lambda total, n: total + n)


def _count_repeated_words(words: Column) -> Column:
    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def build_ngram_struct(digest: Column, start: Column) -> Column:
        text = concat_ws(" ", *get_ngram(start))
        return struct(digest.alias("digest"), text.alias("words"), start.alias("start"))

    def count_repeats(digests: Column) -> Column:
        ordered = sort_array(transform(digests, build_ngram_struct))
        n_covered = bind(bind(ordered, _repeated_ngram_starts), _count_covered_words)
        # If all digests are distinct, no n-gram repeats, so most texts skip the sort.
        return when(_count_duplicates(digests) > 0, n_covered).otherwise(0)

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    digests = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return when(size(words) > _NGRAM_SIZE, bind(digests, count_repeats)).otherwise(0)


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}++", ""))


# Each measure takes a non-null text and its `split_words` array.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_letters": lambda text, words: _count_matching_chars(text, r"[\p{L}\p{M}]"),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    # Lines that contain a word, and how many of those duplicate an earlier line.
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    # Words covered by 5-grams that occur more than once, including the first occurrence.
    "n_repeat_words": lambda text, words: bind(words, _count_repeated_words),
}
