"""End-to-end tests for the corpus pipeline, where each stage consumes the previous one's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from labelyard.storage.scratch import materialize
from tests.llm.corpora import (
    make_random_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)


def test_stages_remove_exactly_the_injected_bad_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item, texts = make_random_text(rng, 30), [
        make_random_text(rng, 100) for _ in range(300)
    ]
    toxic_ids = set(range(0, 300, 6))
    duplicate_ids = {301, 302}
    contaminated_ids = {303}
    for doc_id in toxic_ids:
        # The insults are invented words.
        texts[doc_id] = f"zlorp {texts[doc_id]} fnarg"
    texts += [
        None,
        texts[1],
        f"{texts[2]} more",
        f"{make_random_text(rng, 50)} {benchmark_item}",
    ]
    texts.append(make_random_text(rng, 40_000))
    rows = [(n, text, [None, "a", "b"][n % 7 % 3]) for n, text in enumerate(texts)]
    rows += [rows[4], (None, make_random_text(rng, 20), "a")]
    labels = [(n, int(n in toxic_ids)) for n in range(250)]
    folder = write_corpus(tmp_path, rows, labels, [(0, benchmark_item)])

    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        outputs[name] = docs.collect()

    ids = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }
    assert set(ids["toxicity"]) == {row[0] for row in rows} - toxic_ids
    assert ids["near_duplicates"] == Counter(set(ids["toxicity"]) - duplicate_ids)
    assert ids["decontamination"] == Counter(
        set(ids["near_duplicates"]) - contaminated_ids
    )
    n_words = {
        name: sum(len(split_words(row.text)) for row in output)
        for name, output in outputs.items()
    }
    assert n_words["mixing"] == pytest.approx(1.5 * n_words["decontamination"], abs=2)
    assert max(ids["mixing"].values()) == 2
    assert ids["sharding"] == ids["mixing"]
    assert len({(row.shard, row.slot) for row in outputs["sharding"]}) == len(
        outputs["sharding"]
    )


def test_pipeline_handles_edge_case_corpus(spark, odd_corpus):
    shards = corpus_pipeline.run(spark, odd_corpus).collect()
    assert {row.shard for row in shards} == set(range(8))
    assert all(split_words(row.text) for row in shards)


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    shards = corpus_pipeline.run(spark, empty_corpus)
    assert (
        shards.columns == ["doc_id", "text", "source", "shard", "slot"]
        and shards.isEmpty()
    )
