"""Tests for text quality metrics and cost-based ordering of the rule cascade."""

import random
from collections import Counter

from pyspark.sql.functions import assert_true, length, repeat, sha2

from labelyard.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    plan_cascade,
)
from tests.comparison import get_query_plan
from tests.llm.corpora import (
    corpus,
    make_random_text,
    with_clashing_columns,
    split_words,
)

STEPS_IN_RULE_ORDER = [CascadeStep(rule, 0.0, 0.0) for rule in RULES]


def _reference_text_stats(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), text.count("#"), n_dup_lines, len(repeated)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "😀 ", "#\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result = apply_cascade(corpus(spark, enumerate(texts)), [], metrics)
    assert result.orderBy("doc_id").select(*metrics).collect() == list(
        map(_reference_text_stats, texts)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    valid_text = make_random_text(random.Random(1), 60)
    # The low-quality texts are synthetic.
    cases = [
        (valid_text, None),
        (valid_text, None),
        (None, "too_short"),
        (f"{valid_text} {valid_text}", "repetitive"),
        (valid_text.replace(" ", " | "), "many_symbols"),
        (" ".join(word * 9 for word in valid_text.split()), "odd_word_length"),
        (valid_text + "\nmenu\nhome\nhome\nmenu\nmenu\nhome", "repeated_lines"),
        (valid_text.upper(), "shouting"),
        (" ".join(map(str, range(100, 160))), "few_letters"),
    ]
    docs = with_clashing_columns(corpus(spark, [(None, text) for text, _ in cases]))
    result = apply_cascade(docs, STEPS_IN_RULE_ORDER)
    assert result.columns == docs.columns
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_query_plan(result)
    ]
    assert result.select("text", "rejected_by", "kept").collect() == [
        (text, rule_name, rule_name is None) for text, rule_name in cases
    ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "explosive", lambda m: assert_true(m["text"] != "bad").isNotNull()
    )
    steps = [STEPS_IN_RULE_ORDER[0], CascadeStep(raising_rule, 0.0, 0.0)]
    docs = corpus(
        spark, [(1, "bad"), (2, make_random_text(random.Random(2), 20))]
    ).repartition(1)
    assert [
        row.doc_id for row in apply_cascade(docs, steps).filter("kept").collect()
    ] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def slow_predicate(m):
        return (length(sha2(repeat(m["text"], 2_000_000), 512)) > 0) & (m["text"] < "7")

    rules = [
        Rule("covered", lambda m: m["text"] < "0"),
        Rule("slow", slow_predicate),
        Rule("quick", lambda m: m["text"] < "6"),
    ]
    docs = corpus(spark, [(n, str(n % 10)) for n in range(400)])
    steps = plan_cascade(docs, rules)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 0.6),
        ("slow", 0.25),
        ("covered", 0.0),
    ]
