"""Detect keys, tokens and passwords, using a random forest to filter out false positives.

A high-recall regex finds candidates. Most are harmless: checksums, ids, placeholders, long names. A
forest trained on labelled findings classifies them by length, character class transitions,
dictionary coverage, file path and context words. Matching, feature extraction and scoring all use
built-in expressions, and only the candidates are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from labelyard.llm.columns import bind, text_or_empty
from labelyard.llm.forest import RandomForest, train_forest
from labelyard.storage.scratch import materialize, releasing_scratch

_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    # A quoted value in an assignment.
    r"""(?<=["'])(?<=[=:]["']|[=:>] ["'])[^\s"']{6,}+(?=["'])"""
    # An unquoted value, as in an environment file or a URL.
    r"""|(?<=\w=)[^\s"'=&;,]{8,}+={0,2}"""
    # An unquoted value after a colon or a spaced "=", including its leading whitespace.
    r"|(?:(?<=[=:])[ \t]++|(?<=[ \t]=)(?![=>]))"
    # Values that are themselves URLs or assignments are left to the other branches.
    r"""(?![^\s"']*?(?:://|[=:]["']|\w=[^\s"'=&;,]{8}))[^\s"']++"""
    # The password in a URL.
    r"""|(?<=:)(?<=://[^\s:/]{0,256}:)[^\s"/]+(?=@)"""
    # Any long run of base64 or base64url characters that contains a digit.
    r"|(?<![+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
    r")"
)

# Matches words in prose, snake_case and camelCase.
_WORD_PATTERN = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"

# Number of context characters kept on each side of a candidate.
_CONTEXT_CHARS = 48

# Path categories: samples and tests, configuration, generated files.
_PATH_KINDS = (
    r"test|spec|example|sample|fixture|mock|docs?/|readme",
    r"\.env|conf|settings|secret|credential|\.(ya?ml|ini|toml|properties|tfvars)$",
    r"lock|\.sum$|\.min\.|\.svg$|\.map$|vendor/",
)

# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    "access account admin api app auth base build cache change check client code config content"
    " data date default demo dev dummy encode env error example fake file format get handler here"
    " host http image index insert item key list load local login main manager max model name new"
    " node none null object page pass password path placeholder prod read release replace request"
    " response sample secret server service session set size source string test text the this time"
    " todo token type update user util value version word write your"
).split()


@dataclass(frozen=True)
class SecretModel:
    """A random forest, with the rate of true secrets for each context word in its vocabulary."""

    forest: RandomForest
    neighbours: Mapping[str, float]
    dictionary: Sequence[str]


def _describe_matches(matches: Column, gaps: Column) -> Column:
    def build_match_struct(match: Column, index: Column) -> Column:
        whitespace = regexp_extract(match, r"^[ \t]*", 0)
        prefix = concat_ws(
            "", get(matches, index - 1), gaps[index], left(whitespace, lit(1))
        )
        return struct(
            substr(match, F.length(whitespace) + 1).alias("candidate"),
            right(prefix, lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
        )

    return transform(matches, build_match_struct)


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return `doc_id`, `path`, `start`, `end`, `candidate`, `before` and `after` for each match.

    Offsets are zero-based, in code points. Null and empty texts have no candidates, and duplicate
    rows are reported once.
    """
    text = text_or_empty()

    def with_context(raw_matches: Column) -> Column:
        structs = bind(
            split(text, _CANDIDATE_PATTERN),
            lambda gaps: _describe_matches(raw_matches, gaps),
        )
        return when(size(raw_matches) > 0, structs)

    matches = bind(regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), with_context)
    path = col(path_column).cast("string").alias("path")
    keyed = docs.select(
        "doc_id", path, xxhash64(text).alias("digest"), text.alias("text")
    )
    candidates = keyed.select(
        "doc_id", "path", "digest", posexplode(matches)
    ).distinct()
    end = F.sum("col.advance").over(
        Window.partitionBy("doc_id", "path", "digest").orderBy("pos")
    )
    start = end - F.length("col.candidate")
    return candidates.select(
        "doc_id", "path", start.alias("start"), end.alias("end"), "col.*"
    ).drop("advance")


def _context_words() -> Column:
    """Return the three words before a candidate, nearest first, and the word after it."""
    before, after = (
        regexp_extract_all(text_or_empty(side), lit(_WORD_PATTERN), 0)
        for side in ("before", "after")
    )
    return transform(
        concat(F.slice(reverse(before), 1, 3), F.slice(after, 1, 1)), lower
    )


def build_features(
    secret_rates: Mapping[str, float], dictionary: Sequence[str]
) -> dict[str, Column]:
    """Build the model's features from a finding's `candidate`, `before`, `after` and `path`."""
    candidate = text_or_empty("candidate")
    before = text_or_empty("before")
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    dictionary_regex = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    unmatched_chars = regexp_replace(lower(candidate), dictionary_regex, "")
    rate_lookup = map_from_arrays(
        lit(list(secret_rates)).cast("array<string>"),
        lit(list(secret_rates.values())).cast("array<double>"),
    )
    context_rates = transform(
        _context_words(), lambda word: try_element_at(rate_lookup, word)
    )
    path = lower(text_or_empty("path"))
    return {
        "length": length,
        "transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_transitions": match_ratio("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "separators": match_ratio("[-_./]"),
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        **{
            f"path_kind_{index}": path.rlike(pattern)
            for index, pattern in enumerate(_PATH_KINDS)
        },
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "is_url_password": before.rlike(r"://[^\s:/]*:\z"),
        "nearest_word": coalesce(get(context_rates, 0), lit(-1.0)),
        "most_secret_word": coalesce(array_max(context_rates), lit(-1.0)),
        "least_secret_word": coalesce(array_min(context_rates), lit(2.0)),
    }


def _build_feature_vector(
    secret_rates: Mapping[str, float], dictionary: Sequence[str]
) -> Column:
    return array(
        *[
            value.cast("double")
            for value in build_features(secret_rates, dictionary).values()
        ]
    )


@releasing_scratch()
def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 50_000,
    known_words: int = 128,
    n_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a model on `find_candidates` rows labelled with the boolean `is_secret`.

    At most `max_findings` rows are sampled, by hash. Unlabelled rows are ignored, and other nulls
    are treated as empty strings. The vocabulary is the `known_words` most frequent context words.
    A model trained on no findings filters nothing out.
    """
    columns = ["candidate", "before", "after", "path"]
    label = col("is_secret").cast("boolean").alias("label")
    labelled = findings.select(*columns, label).dropna(subset="label")
    selected = labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(
        max_findings
    )
    sample = materialize(selected, "findings")

    word_counts = (
        sample.select("label", explode(array_distinct(_context_words())).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"), count_if("label").alias("n_secret"))
    )
    top_words = (
        word_counts.filter("n >= 5").orderBy(desc("n"), "word").take(known_words)
    )
    secret_rates = {row.word: (row.n_secret + 1) / (row.n + 2) for row in top_words}
    examples = sample.select(
        _build_feature_vector(secret_rates, dictionary).alias("features"), "label"
    )
    forest = train_forest(materialize(examples, "examples"), n_trees, max_depth, seed)
    return SecretModel(forest, secret_rates, tuple(dictionary))


def score_findings(
    findings: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's `score` and an `is_secret` flag for scores at or above `threshold`."""
    score = model.forest.probability(
        _build_feature_vector(model.neighbours, model.dictionary)
    )
    return findings.withColumn("score", score).withColumn(
        "is_secret", col("score") >= threshold
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `start`, `end`, `score` and `is_secret` for every candidate in `docs`.

    The report is safe to share: each candidate is redacted to a short prefix in `preview`.
    See `find_candidates` for null and duplicate handling. A null path is treated as empty.
    """
    scored = score_findings(find_candidates(docs, path_column), model, threshold)
    preview_length = least(expr("length(candidate) div 5"), lit(4)).cast("int")
    preview = concat(left("candidate", preview_length), lit("…")).alias("preview")
    return scored.select("doc_id", "start", "end", preview, "score", "is_secret")
