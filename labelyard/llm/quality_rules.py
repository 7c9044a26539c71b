"""Filter low-quality text with a rule cascade that short-circuits on the first failed rule.

Rule costs vary by up to 100x, and rules overlap in what they reject. Cost and overlap are profiled
on a sample, and the rules are then applied in order of rejections per second. The order affects
throughput and which rule is reported, never whether a text is kept. Everything runs as built-in
expressions, and the corpus is not shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    greatest,
    inline_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    try_divide,
    when,
)

from labelyard.llm.columns import text_or_empty
from labelyard.llm.rows import unpack_rows, pack_row
from labelyard.llm.text_measures import MEASURES, split_words
from labelyard.storage.scratch import materialize, releasing_scratch

# Timing differences below this are noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named reject predicate over `text` and `MEASURES`, keyed by name. Null does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the sample, and its rejection rate among the texts that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    Rule(
        "repeated_lines",
        lambda m: 2 * m["n_dup_lines"] > greatest(m["n_lines"], lit(4)),
    ),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 3 * m["n_letters"] < m["word_chars"]),
)


def _compute_measure(name: str, words: Column) -> Column:
    return MEASURES[name](col("text"), words).cast("long")


def _with_measures(texts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add measures that share one tokenization, in a generator that Spark evaluates only once."""
    if not names:
        return texts
    measures = transform(
        array(split_words(col("text"))),
        lambda words: struct(
            *[_compute_measure(name, words).alias(name) for name in names]
        ),
    )
    return texts.select("*", inline_outer(measures))


def _reject_condition(rule: Rule, precomputed: Sequence[str]) -> Column:
    """Build the rule's predicate, reusing `precomputed` measures and computing the rest inline."""
    measure_exprs = {
        name: _compute_measure(name, split_words(col("text"))) for name in MEASURES
    }
    return rule.rejects(
        measure_exprs | {name: col(name) for name in ("text", *precomputed)}
    )


def _profile_condition(sample: DataFrame, condition: Column) -> tuple[set[int], float]:
    start = time.perf_counter()
    rows = sample.select("number", condition).collect()
    return {
        row_id for row_id, is_match in rows if is_match
    }, time.perf_counter() - start


@releasing_scratch()
def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order `rules` by profiling them on a random sample of at most `sample_rows` texts.

    Each step greedily picks the rule that rejects the most remaining texts per second. Measures in
    `report` are computed for every text anyway, so they add nothing to a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = (
        docs.select(text_or_empty().alias("text"))
        .sample(fraction, seed)
        .limit(sample_rows)
    )
    numbered = _with_measures(texts, report).withColumn(
        "number", monotonically_increasing_id()
    )
    sample = materialize(numbered, "rule-sample")

    # Measure the fixed job overhead with a scan-only job. The first run warms up the reader.
    remaining, overhead = [
        _profile_condition(sample, octet_length("text") >= 0) for _ in range(2)
    ][-1]
    profiles = []
    for rule in rules:
        rejected, seconds = _profile_condition(sample, _reject_condition(rule, report))
        profiles.append((rule, rejected, max(seconds - overhead, _MIN_SECONDS)))

    steps = []
    while profiles:
        profiles.sort(
            key=lambda profile: (len(profile[1] & remaining) / profile[2], -profile[2])
        )
        rule, rejected, seconds = profiles.pop()
        steps.append(
            CascadeStep(
                rule, seconds, len(rejected & remaining) / max(len(remaining), 1)
            )
        )
        remaining -= rejected
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures in `report`, `rejected_by` (the first failed rule, or null) and `kept`.

    A rule is evaluated only for texts that passed all earlier rules. A row's result depends only on
    its text. All measures of a null or empty text are 0, so `RULES` reject it as too short.
    """
    texts = docs.select(pack_row(), text_or_empty().alias("text"))
    reject_reasons = [
        when(_reject_condition(step.rule, report), step.rule.name) for step in steps
    ]
    # Wrap the result in a generator so it is evaluated once, even if a caller filters on it.
    rejected_by = explode_outer(
        array(coalesce(*reject_reasons, lit(None).cast("string")))
    )
    evaluated = _with_measures(texts, report).withColumn("rejected_by", rejected_by)
    evaluated = evaluated.withColumn("kept", isnull("rejected_by"))
    return unpack_rows(evaluated, *report, "rejected_by", "kept")
