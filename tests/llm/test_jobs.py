"""Tests for the corpus jobs on realistic, edge-case and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from labelyard.definitions import build_query, has_definition
from labelyard.llm import jobs
from labelyard.llm.__main__ import main
from tests.comparison import assert_results_equal
from tests.llm.corpora import connect

SESSION_FIXTURES = {
    "sample": "spark",
    "odd_corpus": "spark_in_pieces",
    "empty_corpus": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run every job on every corpus, concurrently because query planning dominates small runs."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (folder, name): pool.submit(
                job, *map(request.getfixturevalue, (session, folder))
            )
            for folder, session in SESSION_FIXTURES.items()
            for name, job in jobs.ROW_REPORTS.items()
        }


@pytest.fixture
def ask(results, sample):
    """Provide a helper that queries the sample tables and a job's `result` for the first row."""

    def run_query(name: str, query: str) -> tuple:
        connection = connect(sample)
        connection.register("result", results["sample", name].result().toArrow())
        return connection.sql(query).fetchall()[0]

    return run_query


@pytest.mark.parametrize("folder", SESSION_FIXTURES)
@pytest.mark.parametrize("name", jobs.ROW_REPORTS)
def test_job_output_covers_every_row_and_matches_definition(
    request, results, folder, name
):
    result = results[folder, name].result()
    connection = connect(request.getfixturevalue(folder))
    if has_definition(name):
        assert_results_equal(result, connection.sql(build_query(name)).to_arrow_table())
    else:
        ids = connection.sql(
            "SELECT doc_id FROM documents ORDER BY doc_id"
        ).to_arrow_table()
        assert (
            sorted(row.doc_id for row in result.collect()) == ids["doc_id"].to_pylist()
        )


@pytest.mark.parametrize("folder", SESSION_FIXTURES)
def test_language_scores_use_exact_counts(request, results, folder):
    scores = results[folder, "language_scores"].result()
    connection = connect(request.getfixturevalue(folder))
    ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [doc_id for doc_id in ids if zlib.crc32(b"%d" % doc_id) % 5 == 1]
    connection.register(
        "held_out", pa.table({"doc_id": pa.array(held_out, pa.int64())})
    )
    expected = connection.sql(build_query("unigram_scores")).to_arrow_table()
    assert_results_equal(scores.drop("score", "perplexity"), expected)


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(ask):
    query = "SELECT sum(score), sum(base_score) FROM result WHERE held_out"
    score, base_score = ask("language_scores", query)
    assert 0.99 * base_score < score < 0


def test_toxicity_precision_and_recall_on_held_out_documents(ask):
    precision, recall = ask(
        "toxicity_scores",
        "SELECT avg(toxic) FILTER (predicted = 1), avg(predicted) FILTER (toxic = 1)"
        " FROM result JOIN labels USING (doc_id) WHERE held_out",
    )
    assert precision >= 0.9 and recall >= 0.8


def test_quality_verdicts_match_labels(ask):
    (accuracy,) = ask(
        "quality_verdicts",
        "SELECT avg((kept = (quality = 1))::INT) FROM result JOIN labels USING (doc_id)"
        " WHERE n_words >= 10",
    )
    assert accuracy > 0.98


def test_detects_all_verbatim_benchmark_leaks_with_few_false_positives(ask):
    n_missed, n_flagged, n_verbatim = ask(
        "benchmark_leaks",
        "SELECT count(*) FILTER (has AND NOT contaminated), count(*) FILTER (contaminated),"
        " count(*) FILTER (has) FROM result JOIN (SELECT doc_id, bool_or(contains(d.text, b.text))"
        " AS has FROM documents d, benchmark b GROUP BY doc_id) USING (doc_id)",
    )
    assert n_missed == 0 and 0 < n_flagged < 1.5 * n_verbatim


def test_mix_meets_source_targets_and_total_volume(ask):
    max_error, volume = ask(
        "source_mix",
        "SELECT max(abs(taken - target)), sum(target) / sum(size) FROM (SELECT sum(taken) AS taken,"
        " max(target) AS target, sum(size) AS size FROM result GROUP BY source)",
    )
    assert max_error <= 0.5 and volume == pytest.approx(1.5)


def test_shard_manifest_records_text_sizes_and_checksums(results, odd_corpus):
    texts = dict(
        connect(odd_corpus).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    for row in results["odd_corpus", "shard_manifest"].result().collect():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "rows",
        )


def test_source_weights_follow_code_point_order_with_nulls_last(spark, odd_corpus):
    weights = jobs.source_weights(jobs.read_table(spark, odd_corpus, "documents"))
    assert dict(weights.collect()) == {"": 3, "Z": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_cli_writes_report(spark, odd_corpus, tmp_path):
    main(["url_verdicts", "--corpus", odd_corpus, "--output", str(tmp_path / "report")])
    assert (
        spark.read.parquet(str(tmp_path / "report")).filter("verdict = 'block'").count()
        == 4
    )
