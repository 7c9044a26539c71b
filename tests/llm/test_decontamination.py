"""Test that seed, bitmap and rolling-hash filtering finds the same leaks as all-pairs tiling."""

import random
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from labelyard.llm.decontamination import drop_contaminated, find_leaks
from labelyard.llm.tiling import greedy_string_tiling
from tests.llm.corpora import corpus, make_random_text, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.sampled_from([1, 1, 1, 2, 3]), max_size=60)


def _brute_force_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = [*item, "end"], [*text, "stop"], []

    def get_match_length(i: int, j: int) -> int:
        return next(n for n in range(len(item)) if item[i + n] != text[j + n])

    while True:
        starts = product(range(len(item)), range(len(text)))
        neg_length, i, j = min((-get_match_length(i, j), i, j) for i, j in starts)
        if -neg_length < min_match:
            return sorted(tiles)
        tiles.append((i, j, -neg_length))
        for n in range(-neg_length):
            item[i + n], text[j + n] = "used", "taken"


@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_greedy_string_tiling_matches_brute_force(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == _brute_force_tiles(
        item, text, min_match
    )


def test_candidate_filtering_has_no_false_negatives(spark_in_pieces):
    rng = random.Random(0)
    template = [7, 8, 9, 7, 7]
    items = [rng.choices(range(1, 6), k=rng.randint(2, 16)) for _ in range(30)]
    items = [template * (n % 2) + item for n, item in enumerate(items)]
    texts = [
        rng.choices(range(1, 6), k=rng.randint(0, 50)) + template for _ in range(80)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            n_covered = sum(
                length for *_, length in greedy_string_tiling(item, text, 3)
            )
            if 10 * n_covered >= 7 * len(item) and n_covered >= min(6, len(item)):
                expected[doc_id, item_id] = n_covered / len(item)

    docs, benchmark = (
        enumerate(" ".join(map(str, tokens)) for tokens in dataset)
        for dataset in (texts, items)
    )
    benchmark = spark_in_pieces.createDataFrame(benchmark, ITEMS_SCHEMA)
    leaks = find_leaks(corpus(spark_in_pieces, docs), benchmark, 3, 0.7, 6).collect()
    assert 50 < len(expected) < 1000
    assert {(row.doc_id, row.item_id): row.coverage for row in leaks} == expected


def test_locates_reordered_passages_in_long_document(spark):
    rng = random.Random(1)
    parts = [make_random_text(rng, 6) for _ in range(4)]
    quotes = [parts[2].upper(), parts[0].replace(" ", " | "), parts[3]]
    text = " é😀 ".join(
        chunk for quote in quotes for chunk in (make_random_text(rng, 20_000), quote)
    )
    docs = corpus(spark, [(1, text), (2, f"{parts[0]}. {parts[0]}. {parts[0]}.")])
    (leak,) = find_leaks(
        docs, spark.createDataFrame([(5, ". ".join(parts))], ITEMS_SCHEMA)
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage) == (1, 5, 0.75)
    assert [(tile.item_word, text[tile.start : tile.end]) for tile in leak.tiles] == [
        (0, quotes[1]),
        (12, quotes[0]),
        (18, quotes[2]),
    ]


def test_drops_only_contaminated_rows(spark):
    item = "what is the answer here"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, "what is"),
        (5, "the answer here"),
    ]
    clean_rows += [(6, "x")] * 2
    docs = with_clashing_columns(
        corpus(spark, [*clean_rows, (7, item), (7, item), (None, item)])
    )
    benchmark = spark.createDataFrame(
        [(None, item), (None, item), (1, "yes"), (2, None)], ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, with_clashing_columns(benchmark))
    decontaminated_df = drop_contaminated(docs, leaks)
    assert leaks.count() == 2 and decontaminated_df.columns == docs.columns
    assert sorted(decontaminated_df.select("doc_id", "text").collect()) == clean_rows


def test_flags_long_contiguous_match_regardless_of_item_length(spark):
    rng = random.Random(2)
    items = [make_random_text(rng, length).split() for length in (59, 200)]
    quote_spans = [(0, 5, 29), (1, 0, 90), *[(1, start, 13) for start in range(188)]]
    texts = [
        items[item_id][start : start + length] for item_id, start, length in quote_spans
    ]
    texts += [items[1][:12], [*items[1][:12], "and", *items[1][50:62]]]
    docs = corpus(spark, enumerate(f"so {' '.join(words)} there" for words in texts))
    leaks = find_leaks(
        docs, spark.createDataFrame(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    assert {(row.doc_id, row.item_id): row.coverage for row in leaks.collect()} == {
        (doc_id, item_id): length / len(items[item_id])
        for doc_id, (item_id, _, length) in enumerate(quote_spans)
    }
