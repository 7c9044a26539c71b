"""Tests that source mixing meets each source's word budget exactly."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from labelyard.llm.mixing import mix_sources, plan_mix
from labelyard.llm.prefix_sums import with_prefix_sums
from tests.llm.corpora import (
    corpus,
    make_random_text,
    with_clashing_columns,
    split_words,
)

# The sources contain 100, 200, 1000 and 700 words.
SOURCES = ["a"] * 10 + ["b"] * 20 + ["c"] * 100 + [None] * 70
ROWS = [
    (n, f" first\n{make_random_text(random.Random(n), 9)}", source)
    for n, source in enumerate(SOURCES)
]

# The total budget is 3002 words. Source a is capped at 200, and redistributing its excess
# pushes b over its cap of 400. The other sources split the remainder.
WEIGHTS = {"a": 4.0, "b": 1.0, "c": 2.0, None: 1.0}
TARGETS = {"a": 200, "b": 400, "c": 2402 * 2 / 3, None: 2402 / 3}
SETTINGS = {"volume": 1.501, "max_epochs": 2}


def _make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def test_prefix_sums_match_sequential_running_sum(spark_in_pieces):
    rng = random.Random(0)
    rows = sorted((min(n % 9, 2), rng.randrange(50) / 50, n, n % 7) for n in range(500))
    df = spark_in_pieces.createDataFrame(rows, "g int, f double, tie int, v int")
    result = with_prefix_sums(df, ["g"], "f", ["tie"], col("v")).orderBy(
        "g", "f", "tie"
    )
    cumsum = Counter()
    for row in result.collect():
        assert (row.before, row.total) == (
            cumsum[row.g],
            sum(v for g, *_, v in rows if g == row.g),
        )
        cumsum[row.g] += row.v


def test_excess_budget_is_redistributed_and_epochs_are_balanced(spark_in_pieces):
    weights = _make_weights_df(spark_in_pieces, WEIGHTS.items())
    plan = plan_mix(corpus(spark_in_pieces, ROWS), weights, **SETTINGS).collect()
    for source, target in TARGETS.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert sum(row.taken for row in source_rows) == round(target)
        assert all(10 <= row.taken <= 20 for row in source_rows)
        assert sum(row.taken % 10 > 0 for row in source_rows) <= 1


def test_mixed_texts_match_plan(spark):
    weights = _make_weights_df(spark, WEIGHTS.items())
    docs = with_clashing_columns(corpus(spark, ROWS))
    mixed = mix_sources(docs.repartition(3), weights, **SETTINGS)
    word_counts = Counter()
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        assert ROWS[row.doc_id][1].startswith(row.text) and row.size == "mine"
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {
        row.doc_id: row.taken for row in plan_mix(docs, weights, **SETTINGS).collect()
    }


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z", "a"),
        (2, None, "a"),
        (3, "", "wordless"),
        (4, "u", "unweighted"),
        (5, "v", "negative"),
        (6, "w", "null"),
    ]
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("wordless", 9.0),
        ("negative", -1.0),
        ("null", None),
    ]
    mixed = mix_sources(
        corpus(spark, rows), _make_weights_df(spark, weights), volume=100, max_epochs=2
    )
    assert Counter(map(tuple, mixed.collect())) == {rows[0]: 4, rows[2]: 2}
