"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Each word's log-odds of appearing in a toxic text are estimated from labelled documents with an
informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A linear scan finds all
maximal-scoring segments of a text (Ruzzo and Tompa, 1999), so one toxic paragraph isn't diluted by
a long, otherwise clean document. The top segment score of a clean text follows an extreme-value
distribution (Karlin and Altschul, 1990), which gives each segment a length-adjusted surprisal
(negative log E-value). Surprisal is summed over the significant passages and calibrated to a
probability with isotonic regression. The distribution assumes independent words, so trigrams are
deduplicated before summing: repeating a borderline sentence doesn't make a text more toxic.

Every word gets a score, however weak its signal. Its log-odds are shrunk towards those of its long
stem, which are in turn shrunk towards those of its short stem. The less the counts support a
difference, the stronger the shrinkage. This also covers inflected forms missing from the training
data. Estimates are stratified by language, so a word doesn't look toxic just because its language
has a higher rate of toxic labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    inline,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from labelyard.llm.words import Words, tokenize_alphanumeric, map_texts, window_hashes
from labelyard.storage.scratch import materialize, releasing_scratch

_SCORE_SCHEMA = (
    "score double, evidence double,"
    " passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)

# Minimum penalty for a background word. The negative drift ensures that every passage ends.
_MIN_DRIFT = 0.01

_STEM_BYTES = {"short_stem": 4, "long_stem": 6}

# Word forms, ordered from most general to most specific.
_FORMS = (*_STEM_BYTES, "word")


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem scores, keyed by hash, and their calibration parameters.

    A clean text of n words is expected to contain `rate * n * exp(-decay * s)` segments scoring at
    least s. A segment is reported as a passage if this E-value is below `significance`.
    """

    words: np.ndarray
    log_odds: np.ndarray
    other_log_odds: float
    rate: float
    decay: float
    significance: float
    evidence_levels: tuple[float, ...] = (0.0,)
    toxic_shares: tuple[float, ...] = (0.0,)


class _Segment(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    # Index of the nearest preceding segment that starts at a lower prefix sum, or -1.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) for every maximal-scoring segment of `scores`, in linear time."""
    cumsum = np.append(0.0, np.cumsum(scores))
    segments: list[_Segment] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        start = pos
        low = cumsum[pos]
        high = cumsum[pos + 1]
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.low < low:
                if prev.high >= high:
                    break
                start, low = prev.start, prev.low
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(_Segment(start, pos + 1, low, high, prev_idx))
    return [(seg.start, seg.end, float(seg.high - seg.low)) for seg in segments]


def _hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    """Hash the trigram centred on each word of a text."""
    return window_hashes(np.pad(hashes, 1), 3)


def _find_significant_segments(
    model: ToxicityModel, scores: np.ndarray
) -> Iterator[tuple]:
    """Yield (start, end, sum, surprisal) for each segment significant at this text length."""
    for start, end, total in find_maximal_segments(scores):
        surprisal = model.decay * total - math.log(model.rate * len(scores))
        if surprisal > -math.log(model.significance):
            yield start, end, total, surprisal


def _hash_word_forms(tokens: Words) -> list[np.ndarray]:
    """Hash each word's `_FORMS`. Stem hashes are salted so short and long stems don't collide."""
    stems = [
        tokens.stems(n_bytes) + np.uint64(n_bytes) for n_bytes in _STEM_BYTES.values()
    ]
    return [hashes.view(np.int64) for hashes in (*stems, tokens.hashes)]


def _score_texts(
    model: ToxicityModel, known: pd.Index, texts: pa.Array
) -> Iterator[tuple]:
    tokens = tokenize_alphanumeric(texts)
    vocab_idx = np.full(len(tokens.hashes), -1)
    for hashes in reversed(_hash_word_forms(tokens)):
        is_unknown = vocab_idx < 0
        vocab_idx[is_unknown] = known.get_indexer(hashes[is_unknown])
    scores = np.append(model.log_odds, model.other_log_odds)[vocab_idx]
    for text_idx, text_slice in enumerate(tokens.by_text()):
        passages, evidence = [], 0.0
        if segments := list(_find_significant_segments(model, scores[text_slice])):
            starts, ends = tokens.spans(text_idx)
            passages = [
                (
                    starts[start],
                    ends[end - 1],
                    total,
                    -math.expm1(-math.exp(-surprisal)),
                )
                for start, end, total, surprisal in segments
            ]
            _, first_idx = np.unique(
                _hash_trigrams(tokens.hashes[text_slice]), return_index=True
            )
            deduped = scores[text_slice][np.sort(first_idx)]
            evidence += sum(
                surprisal
                for *_, surprisal in _find_significant_segments(model, deduped)
            )
        yield np.interp(
            evidence, model.evidence_levels, model.toxic_shares
        ), evidence, passages


def _toxicity_column(model: ToxicityModel) -> Column:
    score_fn = partial(_score_texts, model, pd.Index(model.words))
    return map_texts(score_fn, _SCORE_SCHEMA, "find_toxic_passages")


def _extract_occurrences(texts: pa.Array) -> Iterator[tuple]:
    """Yield each text's distinct words, with their stems and the trigram at first occurrence."""
    tokens = tokenize_alphanumeric(texts)
    form_hashes = _hash_word_forms(tokens)
    for text_slice in tokens.by_text():
        _, first_idx = np.unique(tokens.hashes[text_slice], return_index=True)
        columns = *(h[text_slice] for h in form_hashes), _hash_trigrams(
            tokens.hashes[text_slice]
        )
        yield tuple(column[first_idx].view(np.int64) for column in columns)


def _count_occurrences(sample: DataFrame) -> DataFrame:
    """Count each word's `toxic` and `clean` occurrences. Duplicate phrases count once."""
    fields = (*_FORMS, "phrase")
    occurrences = map_texts(
        _extract_occurrences,
        ", ".join(f"{name} array<long>" for name in fields),
        "list_uses",
    )
    return (
        sample.select("toxic", "language", occurrences.alias("uses"))
        .select("toxic", "language", "uses.*")
        .select("toxic", "language", inline(arrays_zip(*fields)))
        .distinct()
        .groupBy("language", *_FORMS)
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )


def _build_vocabulary(counts: DataFrame) -> pd.DataFrame:
    """Collect each word's forms, counts and `expected` toxic count from per-language base rates."""
    total = col("toxic") + col("clean")
    toxic_rate = ((F.sum("toxic") + 0.5) / (F.sum(total) + 1)).alias("share")
    vocabulary = (
        counts.join(broadcast(counts.groupBy("language").agg(toxic_rate)), "language")
        # Cast to decimal so that the sum doesn't depend on row order.
        .withColumn("expected", (total * col("share")).cast("decimal(28, 15)"))
        .groupBy(*_FORMS)
        .agg(
            *[
                F.sum(name).cast("double").alias(name)
                for name in ("toxic", "clean", "expected")
            ]
        )
    )
    return vocabulary.toArrow().sort_by("word").to_pandas()


def _log_likelihood(
    toxic: np.ndarray, clean: np.ndarray, logit: np.ndarray
) -> np.ndarray:
    return -toxic * np.logaddexp(0, -logit) - clean * np.logaddexp(0, logit)


def _fit_model(
    vocabulary: pd.DataFrame, prior_words: float, significance: float
) -> ToxicityModel:
    """Score every word and stem, then derive the null distribution of segment scores.

    A form either has its own log-odds or backs off to its parent, the next more general form. Its
    score is the posterior-weighted mean of the two. The prior expects one form of each kind to
    differ from its parent, plus one child of every stem that differs. Short stems back off to the
    background word, which is slightly less frequent in toxic texts.
    """
    toxic, clean, expected = (
        vocabulary[n].to_numpy() for n in ("toxic", "clean", "expected")
    )
    if not toxic.any() or not clean.any():
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), -_MIN_DRIFT, 0, 1, significance
        )
    counts = toxic, clean, expected, toxic + clean - expected
    prior_scale = prior_words / (toxic + clean).sum()

    # A word scores `scores + bg_weight * bg_log_odds`. The background log-odds are computed last.
    scores, bg_weight, entries = np.zeros(len(toxic)), np.ones(len(toxic)), []
    parent_idx, parent_log_odds = np.zeros(len(toxic), np.int64), np.zeros(len(toxic))
    for form in _FORMS:
        hashes, first, inverse = np.unique(
            vocabulary[form], return_index=True, return_inverse=True
        )
        n_toxic, n_clean, expected_toxic, expected_clean = (
            np.bincount(inverse, n) for n in counts
        )
        prior, base_logit = prior_scale * (n_toxic + n_clean), np.log(
            expected_toxic / expected_clean
        )
        toxic_ratio = (n_toxic + prior) / (expected_toxic + prior)
        clean_ratio = (n_clean + prior) / (expected_clean + prior)
        form_log_odds, parent_scores = np.log(toxic_ratio / clean_ratio), scores[first]
        loglik_form, loglik_backoff, loglik_parent = (
            _log_likelihood(n_toxic, n_clean, base_logit + log_odds)
            for log_odds in (form_log_odds, parent_scores, parent_log_odds[first])
        )
        n_siblings = np.bincount(parent_idx[first])[parent_idx[first]]
        sibling_prior = (1 - bg_weight[first]) * (n_siblings - 1) / n_siblings**2
        with np.errstate(divide="ignore"):
            posterior_logit = np.logaddexp(
                np.log(bg_weight[first] / len(hashes)) + loglik_form - loglik_backoff,
                np.log(sibling_prior) + loglik_form - loglik_parent,
            )
        shrinkage = np.exp(-np.logaddexp(0, posterior_logit))
        entry = (
            shrinkage * parent_scores + (1 - shrinkage) * form_log_odds,
            shrinkage * bg_weight[first],
        )
        entries.append((hashes, *entry))
        scores, bg_weight = (values[inverse] for values in entry)
        parent_idx, parent_log_odds = inverse, form_log_odds[inverse]

    n_toxic, n_clean, expected_toxic, expected_clean = (
        bg_weight @ n + 1e-9 for n in counts
    )
    bg_log_odds = min(
        math.log(n_toxic / expected_toxic * expected_clean / n_clean), -_MIN_DRIFT
    )
    scores += bg_weight * bg_log_odds
    # Split each word's occurrences between the classes according to its score.
    clean_ratio = (toxic + clean) / (1 + np.exp(scores) * counts[2] / counts[3])
    rate, decay = _fit_extreme_value_params(clean_ratio / clean_ratio.sum(), scores)
    hashes, scores, bg_weight = map(np.concatenate, zip(*entries))
    return ToxicityModel(
        hashes, scores + bg_weight * bg_log_odds, bg_log_odds, rate, decay, significance
    )


def _fit_extreme_value_params(
    word_probs: np.ndarray, scores: np.ndarray
) -> tuple[float, float]:
    """Return `rate` and `decay` for texts whose words are sampled from `word_probs`.

    The decay is the positive root of E[exp(decay * score)] = 1. The contribution of positive scores
    to that expectation bounds the probability that a high-scoring segment starts at a given word.
    """
    low, high = 0.0, 8.0
    for _ in range(50):
        decay = (low + high) / 2
        low, high = (
            (low, decay) if word_probs @ np.exp(decay * scores) > 1 else (decay, high)
        )
    return float((word_probs * np.exp(decay * scores))[scores > 0].sum()), decay


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit an isotonic regression of toxic rate on binned evidence (pool adjacent violators)."""
    bins = (
        sample.select("toxic", _toxicity_column(model)["evidence"].alias("evidence"))
        .groupBy(ceil(3 * log1p("evidence")))
        .agg(F.round(avg("evidence"), 6), count_if("toxic"), count("*"))
    )
    evidence, pools = [], []
    for _, mean_evidence, n_toxic, n_docs in sorted(bins.collect()):
        evidence.append(mean_evidence)
        pool = np.array([n_toxic, n_docs, 1])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    toxic_rates = [
        n_toxic / n_docs for n_toxic, n_docs, n_bins in pools for _ in range(n_bins)
    ]
    if not toxic_rates:
        return model
    return replace(
        model, evidence_levels=tuple(evidence), toxic_shares=tuple(toxic_rates)
    )


@releasing_scratch()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 20_000,
    prior_words: float = 1000.0,
    significance: float = 0.05,
    language_column: str = "lang",
) -> ToxicityModel:
    """Train a model on up to `max_training_docs` documents with `labels` (`doc_id`, `toxic`).

    Documents are sampled by a hash of their id, and the sample size also bounds the model size. The
    prior is the overall word distribution, weighted as `prior_words` pseudo-counts. Multilingual
    corpora need `language_column`. If it is missing or null, texts are treated as one language.

    Null labels are ignored, and conflicting labels resolve to toxic. If no word separates the two
    classes, every text gets the toxic base rate of the labels, or 0 if there are none.
    """
    train_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample the labels first, because the final limit runs in a single task.
    sample_key = pmod(xxhash64("doc_id"), lit(2**40))
    candidates = train_labels.where(
        sample_key
        < 2**40 * (2 * max_training_docs + 100) / max(train_labels.count(), 1)
    )
    train_labels = broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(max_training_docs)
    )
    language = col(language_column) if language_column in docs.columns else lit("")
    texts = docs.select("doc_id", "text", xxhash64(language).alias("language"))
    sample = materialize(texts.join(train_labels, "doc_id").distinct(), "toxic")

    vocabulary = _build_vocabulary(materialize(_count_occurrences(sample), "uses"))
    return _calibrate_model(_fit_model(vocabulary, prior_words, significance), sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxic `passages`, their total `evidence` and a `score` from 0 to 1.

    A passage has `start` and `end` (zero-based code point offsets), `log_odds` and `p_value`. Each
    row is scored independently from its text, without a shuffle. Null and empty texts have no
    passages and get the same score as any text without passages: the fraction labelled toxic.
    """
    toxicity = _toxicity_column(model)
    return docs.withColumns(
        {name: toxicity[name] for name in ("score", "evidence", "passages")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Drop rows with nonzero evidence and a score of at least `threshold`. No columns are added."""
    toxicity = _toxicity_column(model)
    return docs.where((toxicity["score"] < threshold) | (toxicity["evidence"] == 0))
