"""Tests that the chosen-path similarity join finds the same groups as an all-pairs comparison."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pytest

from labelyard.llm import set_links
from labelyard.llm.chosen_paths import choose_forest_params, build_leaves
from labelyard.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from labelyard.llm.shingles import minhash_signature
from tests.llm.corpora import (
    corpus,
    lower_ascii,
    make_random_text,
    with_clashing_columns,
    split_words,
)


def _brute_force(
    texts: list[str], width: int, threshold_pct: int = 80
) -> dict[int, int]:
    sets = []
    for words in (split_words(lower_ascii(text)) for text in texts):
        sets.append(
            {tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)}
        )
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        low, high = sorted((component[a], component[b]))
        if low < high and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            component = [low if label == high else label for label in component]
    return dict(enumerate(component))


def _apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def _make_near_duplicate_texts() -> list[str]:
    """Generate chained copies near the threshold, texts sharing a long prefix, and unique texts."""
    rng = random.Random(0)
    texts = [make_random_text(rng, 120) for _ in range(8)]
    for _ in range(300):
        texts.append(
            _apply_random_edits(
                rng, rng.choice(texts), rng.choice([0, 1, 2, 3, 6, 7, 8])
            )
        )
    prefix = make_random_text(rng, 60)
    texts += [f"{prefix} {make_random_text(rng, 40)}" for _ in range(150)]
    texts += [make_random_text(rng, rng.randint(1, 50)) for _ in range(50)]
    rng.shuffle(texts)
    return texts


def _compute_components(spark, texts: list[str], **settings) -> dict[int, int]:
    groups = group_near_duplicates(corpus(spark, enumerate(texts)), **settings)
    return dict(groups.select("doc_id", "component_id").collect())


def _make_broken_chain() -> list[str]:
    """Generate a chain where only adjacent texts are near-duplicates, omitting the middle text."""
    rng = random.Random(1)
    words = make_random_text(rng, 3100).split()
    texts = [" ".join(words[n : n + 100]) for n in range(0, 3000, 10) if n != 1500]
    return rng.sample(texts, len(texts))


def _make_borderline_pairs() -> list[str]:
    """Generate text pairs that share either 80 or 79 of 100 words."""
    sizes = [size for pair in range(400) for size in (100, 80 - pair % 2)]
    return [
        " ".join(f"p{n // 2}w{word}" for word in range(size))
        for n, size in enumerate(sizes)
    ]


# Each case is (texts, words per shingle, threshold in percent, sizes that exercise every step).
CASES = {
    "word pairs": (
        _make_near_duplicate_texts(),
        2,
        80,
        {"leaf_size": 8, "block_docs": 16},
    ),
    "five words": (
        _make_near_duplicate_texts(),
        5,
        80,
        {"leaf_size": 8, "block_docs": 16},
    ),
    "low threshold": (
        _make_near_duplicate_texts(),
        3,
        50,
        {"leaf_size": 8, "block_docs": 16},
    ),
    "long chain": (_make_broken_chain(), 2, 80, {"block_docs": 4}),
    "at the threshold": (_make_borderline_pairs(), 1, 80, {}),
}


@pytest.fixture(scope="module")
def found(spark_in_pieces):
    def run_case(
        texts: list[str], width: int, threshold_pct: int, sizes: dict
    ) -> dict[int, int]:
        similarity_params = {"shingle_words": width, "threshold": threshold_pct / 100}
        return _compute_components(spark_in_pieces, texts, **similarity_params, **sizes)

    with ThreadPoolExecutor(len(CASES)) as pool:
        return {name: pool.submit(run_case, *case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_groups_match_brute_force(found, name):
    expected = _brute_force(*CASES[name][:3])
    assert found[name].result() == expected and 1 < len(set(expected.values())) < len(
        expected
    )


def test_large_near_duplicate_group_sends_each_text_to_two_tiles(spark, monkeypatch):
    rng = random.Random(2)
    tile_sizes = []
    confirm_links = set_links.confirm_links
    base_text = make_random_text(rng, 200)
    texts = [_apply_random_edits(rng, base_text, 1) for _ in range(3000)]

    def spy_confirm_links(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return confirm_links(tiles, *args)

    monkeypatch.setattr(set_links, "confirm_links", spy_confirm_links)
    assert set(_compute_components(spark, texts, block_docs=100).values()) == {0}
    assert sum(tile_sizes) <= 2 * len(texts) and max(tile_sizes) < 150


def test_forest_meets_moderate_recall_target(spark):
    rng, rows = np.random.default_rng(3), []
    for pair in range(1000):
        shingles = rng.integers(0, 2**64, 100, np.uint64)
        rows += [
            (2 * pair + n, minhash_signature(shingles[20 * n :]).tobytes())
            for n in (0, 1)
        ]
    forest = choose_forest_params(0.8, 0.95)
    leaves = build_leaves(
        spark.createDataFrame(rows, "doc_id long, sketch binary"), forest, 8, 0
    )
    assert forest.trees < choose_forest_params(0.8, 0.9999).trees
    assert (
        leaves.filter("doc_id = least + 1").select("doc_id").distinct().count() >= 950
    )


def test_keeps_one_row_per_group(spark):
    text = make_random_text(random.Random(4), 50)
    expected = [(1, text), (3, "a b"), (5, None), (6, ""), (7, " "), (None, text)]
    duplicates = [(1, text), (2, text.upper() + " more"), (4, "A\nB")]
    docs = with_clashing_columns(corpus(spark, expected + duplicates))
    deduped = drop_near_duplicates(docs, group_near_duplicates(docs))
    assert deduped.columns == docs.columns
    assert (
        sorted(
            deduped.select("doc_id", "text").collect(), key=lambda row: row.doc_id or 9
        )
        == expected
    )
