"""Tests for secret candidate extraction and classification. All credentials here are fake."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labelyard.llm import secret_scan
from labelyard.llm.__main__ import main
from labelyard.llm.forest import train_forest
from tests.comparison import get_query_plan
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
    write_corpus,
)

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def _make_findings(seed: int, count: int) -> list[tuple]:
    """Generate findings where secrets are random values with a credential name in non-test code."""
    rng, findings = random.Random(seed), []
    for _ in range(count):
        is_random, has_secret_name, is_prod = (rng.random() < 0.75 for _ in range(3))
        key = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=31))
        value = (
            key
            if is_random
            else "_".join(rng.choices(secret_scan.DICTIONARY, k=4)) + "1"
        )
        name = rng.choice(
            ["token", "apiKey"] if has_secret_name else ["commit", "checksum"]
        )
        path = "src/app.py" if is_prod else "tests/app.py"
        before = f'{make_random_text(rng, 4)} {name} = "'
        findings.append(
            (value, before, '" and', path, is_random and has_secret_name and is_prod)
        )
    return findings


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, None, None, False), ("x", "", "", "", None)]
    return secret_scan.train_secret_model(
        spark.createDataFrame(_make_findings(1, 800) + edge_cases, FINDINGS_SCHEMA)
    )


def test_classifies_held_out_findings_accurately_without_udfs(spark, model):
    findings = _make_findings(2, 300)
    rows = [
        (doc_id, before + value + after, path)
        for doc_id, (value, before, after, path, _) in enumerate(findings)
    ]
    report = secret_scan.scan_secrets(corpus(spark, rows), model, "source")
    verdicts = report.collect()

    assert not [
        node for node in ("Python", "Arrow", "UDF") if node in get_query_plan(report)
    ]
    assert len(verdicts) == len(findings)
    assert all(
        rows[v.doc_id][1][v.start : v.end] == findings[v.doc_id][0] for v in verdicts
    )
    assert all(len(v.preview) <= 5 for v in verdicts)
    assert sum(v.is_secret == findings[v.doc_id][-1] for v in verdicts) >= 0.97 * len(
        findings
    )


def test_cli_trains_on_findings_in_corpus_folder(spark, tmp_path):
    value = "7qLx0ZpT3vKd9RmB2hWc5YsN8gJf4UaE"
    texts = [f'so token = "{value}" and', f'so commit = "{value}" and', None]
    folder = write_corpus(
        tmp_path, [(n, text, "src/app.py") for n, text in enumerate(texts)]
    )
    spark.createDataFrame(_make_findings(1, 400), FINDINGS_SCHEMA).write.parquet(
        f"{folder}/findings.parquet"
    )
    main(["secret_findings", "--corpus", folder, "--output", f"{folder}/report"])
    report = spark.read.parquet(f"{folder}/report").select("doc_id", "is_secret")
    assert dict(report.collect()) == {0: True, 1: False}


def test_locates_candidates_in_edge_case_rows(spark):
    text = (
        "é😀 pw: 'hunter-two' ordinaryverylongword K=abcdefgh "
        + "z " * 50_000
        + "a1" * 9
    )
    rows = [*make_edge_case_documents(), (None, text, None), (None, text, None)]
    candidates = secret_scan.find_candidates(
        with_clashing_columns(corpus(spark, rows)), "source"
    )
    spans = sorted((row.start, row.end, row.candidate) for row in candidates.collect())
    assert [candidate for *_, candidate in spans] == [
        "hunter-two",
        "abcdefgh",
        "a1" * 9,
    ]
    assert all(text[start:end] == candidate for start, end, candidate in spans)


def test_unquoted_config_values_and_url_passwords_are_candidates(spark):
    # These credentials are fake.
    expected = {
        "password: hunter2!": ["hunter2!"],
        "db:\n  user: me\n  password: \t  p&s;w,d=\n": ["me", "p&s;w,d="],
        "password = Tr0ub4&3\npin =4711\npw= x#1": ["Tr0ub4&3", "4711", "x#1"],
        "url: postgres://me:s3@cr:t@db.example:5432/app": ["s3@cr:t"],
        "redis://:pw!@cache": ["pw!"],
        "env: TOKEN=abcdefgh note: key='hunter-two'": ["abcdefgh", "hunter-two"],
        "see: https://example.org:8080/a@b at 12:30": [],
    }
    texts = list(expected)
    actual = {text: [] for text in expected}
    candidates = secret_scan.find_candidates(
        corpus(spark, enumerate(texts)), "source"
    ).orderBy("start")
    for row in candidates.collect():
        assert texts[row.doc_id][row.start : row.end] == row.candidate
        actual[texts[row.doc_id]].append(row.candidate)
    assert actual == expected


def test_features_match_hand_computed_values(spark):
    input_row = ("myKey_77zz", "the apiKey = ", None, "tests/a.py", None)
    finding = spark.createDataFrame([input_row], FINDINGS_SCHEMA)
    features = secret_scan.build_features({"key": 0.9, "the": 0.2}, ["key", "my"])
    row = finding.select(
        *[column.alias(name) for name, column in features.items()]
    ).first()
    assert (row.length, row.transitions) == (10, 0.6)
    assert (row.dictionary_coverage, row.repeats) == (0.5, 0.2)
    assert (row.path_kind_0, row.path_kind_1, row.is_assigned) == (True, False, True)
    assert (row.nearest_word, row.least_secret_word) == (0.9, 0.2)


def test_forest_expression_matches_fitted_model(spark):
    rng = random.Random(3)
    points = [[rng.random() for _ in range(3)] for _ in range(200)]
    rows = [(point, point[0] + point[1] * rng.random() > 0.8) for point in points]
    examples = spark.createDataFrame(
        rows, "features array<double>, label boolean"
    ).coalesce(1)
    vectors = examples.withColumn("vector", array_to_vector(col("features")))
    vectors = vectors.withColumn("label", col("label").cast("double"))
    estimator = RandomForestClassifier(
        featuresCol="vector", numTrees=5, maxDepth=4, seed=0
    )
    fitted = estimator.fit(vectors)
    probability_expr = train_forest(examples, 5, 4, 0).probability(col("features"))
    abs_error = F.abs(probability_expr - vector_to_array(col("probability"))[1])
    assert fitted.transform(vectors).select(F.max(abs_error)).first()[0] < 1e-12


def test_untrained_model_flags_every_candidate(spark):
    untrained = secret_scan.train_secret_model(
        spark.createDataFrame([], FINDINGS_SCHEMA)
    )
    report = secret_scan.scan_secrets(
        corpus(spark, [(1, "1" * 16)]), untrained, "source"
    )
    assert report.select("score", "is_secret").collect() == [(1.0, True)]
    assert secret_scan.scan_secrets(corpus(spark, []), untrained, "source").isEmpty()
