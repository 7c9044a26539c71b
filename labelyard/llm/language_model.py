"""A class-based bigram language model (Brown et al., 1992) for scoring text fluency.

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Every
training word keeps its exact count. All sufficiently frequent words are clustered individually,
with no cap on their number. Rare words have too little context for that, so they are clustered by
suffix, which also assigns a class to out-of-vocabulary words.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded head of frequent
words is sent to the tasks. It covers most tokens, including all the hot keys that would skew a
join. The remaining tokens are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from labelyard.errors import InvalidRequest
from labelyard.llm.columns import text_or_empty
from labelyard.llm.word_classes import exchange_classes
from labelyard.llm.words import mix64, slice_batch, spaced_words
from labelyard.operators.numbering import number_in_order
from labelyard.storage.scratch import materialize, releasing_scratch, stores_result

# Additive smoothing constant, applied to every word's count and to a single unknown word.
_SMOOTHING = 0.5

# Unit 0 is end-of-text, other units below this are suffix buckets, and the rest are frequent words.
_N_SUFFIXES = 1024

# Small corpora have few frequent words, so cluster at least this many regardless of their counts.
_MIN_CLUSTERED_WORDS = 3072

# Number of tokens a task buffers before emitting partial counts, which bounds its memory use.
_TOKENS_PER_BATCH = 2_500_000


class _HeadVocabulary(NamedTuple):
    """The most frequent words, with their counts and clustering units."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` holds each word's hash as `word`, along with its `count`.

    `tail` holds `word` and `unit` for the clustered words that don't fit in the head, if any.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    head: _HeadVocabulary
    tail: DataFrame | None
    classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix buckets and per-text offsets. The end-of-text token is 0."""
    words = spaced_words(texts)
    last_bytes = np.zeros(len(words.ends), np.uint64)
    for i in (1, 2, 3):
        last_bytes = (
            last_bytes << np.uint64(8)
            | words.data[np.maximum(words.ends - i, words.starts)]
        )
    suffixes = (mix64(last_bytes) % np.uint64(_N_SUFFIXES - 1) + np.uint64(1)).astype(
        np.int16
    )
    text_ends = words.bounds[1:]
    tokens = np.insert(words.hashes.view(np.int64), text_ends, 0)
    return (
        tokens,
        np.insert(suffixes, text_ends, 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries that `slice_batch` chooses for their texts."""
    for batch in batches:
        offset = 0
        for texts in slice_batch(batch["text"]):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def _count_keys(
    keys_of: Callable[[pa.RecordBatch], dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the keys extracted by `keys_of`. A key may appear more than once."""

    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(buffer)
        counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.to_batches(max_chunksize=2**16)

    buffer = []
    for part in _split_batches(batches):
        buffer.append(pa.record_batch(keys_of(part)))
        if sum(map(len, buffer)) >= _TOKENS_PER_BATCH:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _word_keys(part: pa.RecordBatch) -> dict:
    tokens, suffixes, _ = _tokenize(part["text"])
    return {"word": tokens, "ending": suffixes}


def _extract_tail_words(
    index: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in _split_batches(batches):
        tokens, _, offsets = _tokenize(part["text"])
        row_ids = np.repeat(part["row"].to_numpy(), np.diff(offsets))
        is_rare = index.get_indexer(tokens) < 0
        yield pa.record_batch({"row": row_ids[is_rare], "word": tokens[is_rare]})


def _join_tail_units(
    texts: DataFrame, head: _HeadVocabulary, tail: DataFrame | None
) -> DataFrame:
    """Add a `tail` array column with the entries of `tail` that match each text's words."""
    if tail is None:
        return texts
    texts = materialize(texts.withColumn("row", monotonically_increasing_id()), "texts")
    tail_matches = (
        texts.mapInArrow(
            partial(_extract_tail_words, pd.Index(head.words)), "row long, word long"
        )
        .join(tail, "word")
        .groupBy("row")
        .agg(collect_set(struct("word", "unit")).alias("tail"))
    )
    return texts.join(tail_matches, "row", "left")


def _look_up_units(
    head: _HeadVocabulary,
    part: pa.RecordBatch,
    tokens: np.ndarray,
    suffixes: np.ndarray,
    rank: np.ndarray,
) -> np.ndarray:
    """Look up each token's unit in the head (by `rank`) or `tail`, falling back to its suffix."""
    units = suffixes.astype(np.int64)
    in_head = rank >= 0
    units[in_head] = head.units[rank[in_head]]
    if "tail" in part.column_names:
        words, tail_units = (
            column.to_numpy() for column in part["tail"].flatten().flatten()
        )
        words, first_indices = np.unique(words, return_index=True)
        positions = pd.Index(words).get_indexer(tokens)
        units[positions >= 0] = tail_units[first_indices[positions[positions >= 0]]]
    return units


def _bigram_keys(head: _HeadVocabulary, index: pd.Index, part: pa.RecordBatch) -> dict:
    tokens, suffixes, _ = _tokenize(part["text"])
    units = _look_up_units(head, part, tokens, suffixes, index.get_indexer(tokens))
    # The last token is end-of-text, so wrapping around gives the first token the correct context.
    return {"pair": np.roll(units, 1) << 32 | units}


def _count_bigrams(
    head: _HeadVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for counts in _count_keys(
        partial(_bigram_keys, head, pd.Index(head.words)), batches
    ):
        pair = counts["pair"].to_numpy()
        left = (pair >> 32).astype(np.int32)
        right = pair.astype(np.int32)
        yield pa.record_batch(
            {"left": left, "right": right, "count": counts["count_all"]}
        )


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` words, most frequent first, using a count histogram for the cutoff."""
    count_bucket = floor(8 * log2("count"))
    min_bucket, n_words = 0, 0
    for bucket, n in sorted(
        vocabulary.groupBy(count_bucket).count().collect(), reverse=True
    ):
        n_words += n
        if n_words > limit:
            min_bucket = bucket + 1
            break
    frequent = vocabulary.where(count_bucket >= min_bucket).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _compute_unit_masses(groups: list) -> np.ndarray:
    """Return the sum of the smoothed word counts for each unit.

    `groups` aggregates rare words by suffix (`ending`) and clustered words by count (`own`).
    """
    suffix_masses = np.zeros(_N_SUFFIXES)
    word_masses = []
    for group in sorted(groups, key=lambda group: -group.own):
        if group.own:
            word_masses.append(np.full(group.n_words, group.own + _SMOOTHING))
        else:
            suffix_masses[group.ending] = group.n_tokens + _SMOOTHING * group.n_words
    return np.concatenate([suffix_masses, *word_masses])


@stores_result
def _tail_units(clustered: DataFrame, n_in_head: int) -> DataFrame:
    """Assign unit ids to the clustered words outside the head, continuing the head's ordering."""
    ranked = clustered.select("word", (-col("count")).alias("rarity"))
    numbered = number_in_order(ranked, ["rarity", "word"], "rank").where(
        col("rank") >= n_in_head
    )
    return numbered.select("word", (_N_SUFFIXES + col("rank")).alias("unit"))


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    min_count: int = 10,
    passes: int = 5,
    head_words: int = 2**19,
) -> ClassModel:
    """Count the unigrams and bigrams in `docs` and cluster the words into `n_classes` classes.

    Words seen at least `min_count` times are clustered individually, in `passes` passes of the
    exchange algorithm. The threshold is lowered for small corpora. `head_words` limits how much of
    the vocabulary tasks hold in memory and does not affect the result. Duplicate rows are counted
    each time, and a null or empty text is a single end-of-text token. Empty input produces an
    empty vocabulary.
    """
    if n_classes < 2:
        raise InvalidRequest("There must be a class for words besides that of the end.")
    texts = docs.select(text_or_empty().alias("text"))
    count_words = partial(_count_keys, _word_keys)
    partial_counts = texts.mapInArrow(
        count_words, "word long, ending short, count_all long"
    )
    totals = partial_counts.groupBy("word", "ending").agg(
        F.sum("count_all").alias("count")
    )
    vocabulary = materialize(totals, "vocabulary")
    top_words = (
        vocabulary.where("ending > 0").orderBy(desc("count")).take(_MIN_CLUSTERED_WORDS)
    )
    min_count = min([min_count, *(row["count"] for row in top_words)])
    is_clustered = (col("count") >= min_count) & (col("ending") > 0)
    clustered_count = when(is_clustered, col("count")).otherwise(0).alias("own")
    groups = (
        vocabulary.groupBy(
            clustered_count, when(~is_clustered, col("ending")).alias("ending")
        )
        .agg(F.sum("count").alias("n_tokens"), count("*").alias("n_words"))
        .collect()
    )
    masses = _compute_unit_masses(groups)

    frequent = _collect_top_words(vocabulary, head_words)
    head = _HeadVocabulary(
        *(np.array(frequent[name], np.int64) for name in ("word", "count", "ending"))
    )
    head_indices = np.flatnonzero((head.counts >= min_count) & (head.units > 0))
    head.units[head_indices] = _N_SUFFIXES + np.arange(len(head_indices))
    has_tail = len(masses) > _N_SUFFIXES + len(head_indices)
    tail = (
        _tail_units(vocabulary.where(is_clustered), len(head_indices))
        if has_tail
        else None
    )

    with releasing_scratch():
        rows = _join_tail_units(texts, head, tail)
        count_bigrams = partial(_count_bigrams, head)
        classes, bigrams = exchange_classes(
            rows, len(masses), n_classes, passes, count_bigrams
        )

    # Witten-Bell smoothing: classes with more distinct successors put more weight on the priors.
    priors = (bigrams.sum(axis=0) + _SMOOTHING) / (
        bigrams.sum() + _SMOOTHING * n_classes
    )
    n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    return ClassModel(
        vocabulary=vocabulary,
        n_tokens=sum(group.n_tokens for group in groups),
        n_words=sum(group.n_words for group in groups),
        head=head,
        tail=tail,
        classes=classes,
        transitions=(bigrams + n_successors * priors)
        / (bigrams.sum(axis=1, keepdims=True) + n_successors),
        class_masses=np.bincount(classes, masses, n_classes) + _SMOOTHING,
    )


def _score_with_head(
    head: _HeadVocabulary,
    classes: np.ndarray,
    steps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial scores from the head, listing tokens outside it in `rare`."""
    index = pd.Index(head.words)
    log_counts = np.append(np.log10(head.counts + _SMOOTHING), 0)
    for part in _split_batches(batches):
        tokens, suffixes, offsets = _tokenize(part["text"])
        rank = index.get_indexer(tokens)
        class_ids = classes[_look_up_units(head, part, tokens, suffixes, rank)]
        rare_indices = np.flatnonzero(rank < 0)
        partial_scores = {
            "doc_id": part["doc_id"],
            "n_tokens": np.diff(offsets),
            "class_part": np.add.reduceat(
                steps[np.roll(class_ids, 1), class_ids], offsets[:-1]
            ),
            "head_part": np.add.reduceat(log_counts[rank], offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), tokens[rare_indices]
            ),
        }
        yield pa.record_batch(partial_scores)


@stores_result
def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the text's log10 probability. P(word | class) uses add-0.5 smoothing over the class's
    words and one unknown word. `base_score` is a unigram baseline that ignores classes and context.
    Duplicate rows and rows with a null id are scored like any other row.
    """
    steps = np.log10(model.transitions / model.class_masses)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    head_scores = _join_tail_units(texts, model.head, model.tail).mapInArrow(
        partial(_score_with_head, model.head, model.classes, steps),
        "doc_id long, n_tokens long, class_part double, head_part double, rare array<long>",
    )
    head_scores = materialize(
        head_scores.withColumn("row", monotonically_increasing_id()), "head-scores"
    )

    # Use decimals so that the sum does not depend on aggregation order.
    log_count = log10(col("count") + _SMOOTHING).cast("decimal(18, 15)")
    rare_scores = (
        head_scores.select("row", explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log_count).cast("double").alias("rare_part"),
        )
    )
    n_unknown = size("rare") - zeroifnull("n_found")
    word_part = (
        col("head_part") + zeroifnull("rare_part") + n_unknown * np.log10(_SMOOTHING)
    )
    total_mass = model.n_tokens + _SMOOTHING * (model.n_words + 1)
    score = word_part + col("class_part")
    return head_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - n_unknown).alias("n_known"),
        (word_part - col("n_tokens") * np.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
