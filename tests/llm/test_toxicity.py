"""Tests for toxic passage detection, offsets and calibration. The insults are invented words."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelyard.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import get_query_plan
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)

INSULTS = ("grobnik", "zlorp", "fnarg")
LABELS_SCHEMA = "doc_id long, toxic int"


def _brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple]:
    """Select the shortest maximum-sum segment, then recurse on both sides of it."""
    segments = [
        (sum(scores[i:j]), i - j, i, j)
        for i, j in combinations(range(start, end + 1), 2)
    ]
    total, _, i, j = max(segments, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *_brute_force_maximal_segments(scores, start, i),
        (i, j, total),
        *_brute_force_maximal_segments(scores, j, end),
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == _brute_force_maximal_segments(scores, 0, len(scores))


def _make_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{make_random_text(rng, 8, 400)} {rng.choice(INSULTS)}" for _ in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with 5% label noise and 200 duplicates of one toxic text."""
    rng = random.Random(0)
    texts = [
        make_random_text(rng, 80, 400) + f" {_make_toxic_text(rng)}" * (n % 10 == 0)
        for n in range(500)
    ]
    labels = [(n, int(n % 10 == 0 or n % 20 == 1)) for n in range(500)]
    texts += [f"blameless {texts[0]}"] * 200
    labels += [(n, 1) for n in range(500, 700)] + [
        (2, None),
        (None, 1),
        (0, 0),
        (9999, 1),
    ]
    return train_toxicity(
        corpus(spark, enumerate(texts)), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    rng = random.Random(1)
    texts = [
        f"blameless {make_random_text(rng, 90, 400)} {_make_toxic_text(rng) * (n % 2)}"
        for n in range(100)
    ]
    scored = score_toxicity(corpus(spark, enumerate(texts)), model)
    # Only the insults and the two stems of each have large log-odds.
    assert (
        (model.log_odds >= 2.5).sum()
        == (abs(model.log_odds) > 0.5).sum()
        == 3 * len(INSULTS)
    )
    assert "Exchange" not in get_query_plan(scored)
    for row in scored.collect():
        assert (
            row.score > 0.9 if row.doc_id % 2 else row.score == pytest.approx(25 / 450)
        )


def test_locates_every_toxic_passage_in_very_long_text(spark, model):
    rng = random.Random(2)
    passages = ["GROBNIK!! you é zlorp, “fnarg", "zlorps### fnarged### fnarg"]
    text = " ".join(
        part
        for passage in passages
        for part in (make_random_text(rng, 30_000), "😀", passage)
    )
    row = score_toxicity(corpus(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5 and all(passage.p_value < 0.05 for passage in row.passages)


def test_duplicate_lines_are_all_located_but_add_no_evidence(spark, model):
    rng = random.Random(3)
    line = f"{make_random_text(rng, 2000)} {_make_toxic_text(rng)} {make_random_text(rng, 2000)}\n"
    single, repeated = score_toxicity(
        corpus(spark, [(1, line), (2, line * 5)]), model
    ).collect()
    assert (len(single.passages), len(repeated.passages)) == (1, 5)
    assert repeated.evidence == pytest.approx(single.evidence, abs=0.01)
    assert (
        repeated.score == pytest.approx(single.score, abs=0.001)
        and repeated.score > 0.5
    )


def test_edge_case_rows_are_scored_and_kept(spark, model):
    rows = [
        *make_edge_case_documents(),
        (None, "fine"),
        (None, "fine"),
        *[(None, "zlorp fnarg zlorp")] * 2,
    ]
    docs = with_clashing_columns(corpus(spark, rows))
    assert [row.score > 0.3 for row in score_toxicity(docs, model).collect()].count(
        True
    ) == 2
    assert drop_toxic(docs, model, 0.3).collect() == docs.collect()[:-2]


def test_detects_toxic_passage_despite_invalid_utf8(spark, model):
    # The text deliberately contains invalid UTF-8 bytes.
    docs = spark.sql(
        "SELECT string(X'FFE2') || ' zlorp fnarg zlorp ' || string(X'C2') AS text"
    )
    assert score_toxicity(docs, model).first().score > 0.3


def test_training_sample_is_bounded(spark):
    docs = corpus(spark, [(n, f"text{n}") for n in range(300)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    (toxic_fraction,) = train_toxicity(docs, labels, max_training_docs=7).toxic_shares
    assert toxic_fraction * 7 == pytest.approx(round(toxic_fraction * 7))


def _train_and_predict(spark, train_rows: list[tuple], texts: list[str]) -> list[bool]:
    """Train on (text, language, label) rows and predict whether each of `texts` is toxic."""
    rows = [(n, *row) for n, row in enumerate(train_rows)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, toxic boolean"
    )
    scored = score_toxicity(corpus(spark, enumerate(texts)), train_toxicity(docs, docs))
    return [row.score > 0.5 for row in scored.orderBy("doc_id").collect()]


def test_mildly_toxic_words_accumulate_into_toxic_passage(spark):
    rng = random.Random(4)

    def make_text(n_mild: int) -> str:
        mild_text = "".join(
            f" blarf {make_random_text(rng, 2, 400)}" for _ in range(n_mild)
        )
        return make_random_text(rng, 60, 400) + mild_text

    # The word appears in every toxic text, but also in every fourth non-toxic text.
    train_rows = [(make_text(12), "en", True) for _ in range(100)]
    train_rows += [(make_text(n % 4 == 0), "en", False) for n in range(400)]
    assert _train_and_predict(
        spark, train_rows, [make_text(12), make_text(1), make_text(0)]
    ) == [True, False, False]


def test_long_stem_distinguishes_insults_from_words_with_same_prefix(spark):
    rng = random.Random(5)

    def make_text(stem: str) -> str:
        return " ".join(
            f"{make_random_text(rng, 9, 400)} {stem}{make_random_text(rng, 1)}"
            for _ in range(5)
        )

    train_rows = [(make_text("grobni"), "en", True) for _ in range(40)]
    train_rows += [(make_text("grobel"), "en", False) for _ in range(160)]
    assert _train_and_predict(
        spark, train_rows, [make_text("grobni"), make_text("grobel")]
    ) == [True, False]


def test_per_language_label_skew_does_not_bias_predictions(spark):
    rng = random.Random(6)

    def make_foreign_text(is_toxic: bool) -> str:
        parts = (
            make_random_text(rng, 15, 40).replace("w", "v") + " zlorp" * is_toxic
            for _ in range(4)
        )
        return " ".join(parts)

    train_rows = [(make_random_text(rng, 60, 40), "en", False) for _ in range(300)]
    train_rows += [(make_foreign_text(n % 4 > 0), None, n % 4 > 0) for n in range(100)]
    assert _train_and_predict(
        spark, train_rows, [make_foreign_text(True), make_foreign_text(False)]
    ) == [True, False]
