"""Tests for exchange clustering and the class-based language model's probabilities."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from labelyard.llm import word_classes
from labelyard.llm.language_model import score_texts, train_class_model
from labelyard.llm.word_classes import find_best_class, exchange_classes, log_likelihood
from labelyard.llm.words import spaced_words
from tests.llm.corpora import corpus, with_clashing_columns

ARTICLES = ("the", "a", "one")
NOUNS = ("cat", "dog", "owl", "fox")
VERBS = ("sees", "hears", "bites")


def _make_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    template = (ARTICLES, NOUNS, VERBS, ARTICLES, NOUNS)
    return [" ".join(map(rng.choice, template)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark_in_pieces):
    return train_class_model(
        corpus(spark_in_pieces, enumerate(_make_sentences(0, 300))), n_classes=6
    )


def _get_word_class(model, word: str) -> int:
    (word_hash,) = spaced_words(pa.array([word])).hashes.view(np.int64)
    return model.classes[model.head.units[model.head.words == word_hash]].item()


@pytest.mark.parametrize("seed", range(20))
def test_exchange_selects_maximum_likelihood_class(seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 9, 200)
    classes = np.append(0, rng.integers(1, 4, 8))

    def count_bigrams(target_class: int) -> np.ndarray:
        sequence = np.where(tokens == 5, target_class, classes[tokens])
        return (
            np.bincount(4 * np.roll(sequence, 1) + sequence, minlength=16).reshape(4, 4)
            * 1.0
        )

    after, before = (np.roll(tokens, shift)[tokens == 5] for shift in (-1, 1))
    counts = [
        np.bincount(classes[side[side != 5]], minlength=4) for side in (after, before)
    ]
    best_class = find_best_class(
        count_bigrams(classes[5]), classes[5], *counts, (after == 5).sum()
    )
    max_log_likelihood = max(
        log_likelihood(count_bigrams(class_id)) for class_id in (1, 2, 3)
    )
    assert log_likelihood(count_bigrams(best_class)) == pytest.approx(
        max_log_likelihood
    )


def test_no_class_mixes_parts_of_speech(model):
    classes = [
        {_get_word_class(model, word) for word in words}
        for words in (ARTICLES, NOUNS, VERBS)
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))
    assert model.transitions.sum(axis=1) == pytest.approx(1)


def test_score_is_log_product_of_transitions_and_emissions(spark_in_pieces, model):
    counts = Counter(
        word for text in _make_sentences(0, 300) for word in [*text.split(), None]
    )
    classes = {word: _get_word_class(model, word) if word else 0 for word in counts}

    def probability(previous: str | None, word: str | None) -> float:
        mass = 0.5 + sum(
            n + 0.5 for other, n in counts.items() if classes[other] == classes[word]
        )
        return (
            model.transitions[classes[previous], classes[word]]
            * (counts[word] + 0.5)
            / mass
        )

    texts = ["The cat sees a dog", "cat the a dog sees", "", "owl"]
    rows = sorted(
        score_texts(corpus(spark_in_pieces, enumerate(texts)), model).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        bigrams = pairwise([None, *text.lower().split(), None])
        assert row.score == pytest.approx(
            sum(math.log10(probability(*pair)) for pair in bigrams)
        )
    assert rows[0].perplexity < 5 and rows[1].perplexity > 100


def test_tail_word_counts_are_exact(spark):
    texts = [
        f"{text} rare{n % 50} unique{n}"
        for n, text in enumerate(_make_sentences(1, 200))
    ]
    docs = corpus(spark, enumerate(texts))
    unseen = [(None, "rare1 novel"), (None, "rare1 novel"), (None, None)]
    eval_docs = with_clashing_columns(corpus(spark, [*enumerate(texts), *unseen]))
    full_head, small_head = (
        score_texts(eval_docs, train_class_model(docs, 4, 10, 2, n_head)).orderBy(
            "doc_id", "score"
        )
        for n_head in (1000, 11)
    )
    assert [row.n_known for row in small_head.take(3)] == [2, 2, 1]
    for full_head_row, small_head_row in zip(
        full_head.collect(), small_head.collect(), strict=True
    ):
        assert full_head_row == pytest.approx(small_head_row)


def test_every_frequent_word_is_clustered_by_context(spark):
    # All words share a suffix, so only their neighbours distinguish nouns from verbs.
    words = [f"w{n}ing" for n in range(4000)]
    texts = [
        f"the {word} sleeps" if n % 2 else f"we {word} it"
        for n, word in enumerate(words)
    ]
    model = train_class_model(corpus(spark, enumerate(texts * 10)))
    verbs, nouns = (
        {_get_word_class(model, word) for word in words[start::2]} for start in (0, 1)
    )
    assert not verbs & nouns


def test_clustered_tail_words_keep_their_classes(spark_in_pieces, model):
    docs = corpus(spark_in_pieces, enumerate(_make_sentences(0, 300)))
    small_head_model = train_class_model(docs, n_classes=6, head_words=4)
    assert model.tail is None and small_head_model.tail.count() >= 7
    eval_docs = corpus(
        spark_in_pieces,
        enumerate([*_make_sentences(2, 30), "a novel owl", "the", None]),
    )
    full_head, small_head = (
        sorted(score_texts(eval_docs, m).collect()) for m in (model, small_head_model)
    )
    for full_head_row, small_head_row in zip(full_head, small_head, strict=True):
        assert full_head_row == pytest.approx(small_head_row)


def test_exchange_pass_scans_neighbours_once_and_keeps_exact_counts(
    spark_in_pieces, monkeypatch
):
    rng = random.Random(0)
    counts = [1, 2, 65_534, 65_535, 65_536, 131_070, 3_000_000]
    rows = [
        (rng.randrange(30), rng.randrange(30), rng.choice(counts)) for _ in range(400)
    ]
    bigrams = spark_in_pieces.createDataFrame(rows, "left int, right int, count long")
    original = word_classes._neighbour_lists
    scans = []

    def spy_neighbour_lists(*args):
        neighbours = original(*args)
        map_in_arrow = neighbours.mapInArrow
        neighbours.mapInArrow = lambda *map_args: scans.append(
            map_args
        ) or map_in_arrow(*map_args)
        return neighbours

    monkeypatch.setattr(word_classes, "_neighbour_lists", spy_neighbour_lists)
    classes, pair_counts = exchange_classes(bigrams, n_units=30, n_classes=4, passes=1)
    expected = np.zeros((4, 4))
    for left, right, count in rows:
        expected[classes[left], classes[right]] += count
    assert np.array_equal(pair_counts, expected)
    assert len(scans) == 2
