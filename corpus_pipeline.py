"""Build training shards from raw documents: `python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the cluster's
shared storage and read back, so losing an executor requires recomputing at most part of one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from labelyard.llm import jobs
from labelyard.llm.decontamination import drop_contaminated, find_leaks
from labelyard.llm.mixing import mix_sources
from labelyard.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from labelyard.llm.sharding import assign_shards, write_shards
from labelyard.llm.toxicity import drop_toxic
from labelyard.session import build_session
from labelyard.storage.scratch import stores_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the `labels` table. Empty texts are kept."""
    return drop_toxic(
        docs, jobs.toxicity_model(spark, sf_dir, docs), jobs.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest ID per group.

    Documents with no words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, group_near_duplicates(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the `benchmark` table. Empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    Documents with no words are dropped. The last document of a source may be truncated,
    so `n_chars` is recomputed if present.
    """
    mixed = mix_sources(
        docs, jobs.source_weights(docs), jobs.MIX_VOLUME, jobs.MIX_EPOCHS
    )
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row. Each copy of a document gets a unique position."""
    return assign_shards(docs, jobs.N_SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and shard a corpus.")
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    given = parser.parse_args()
    write_shards(
        run(build_session("labelyard corpus pipeline"), given.corpus), given.output
    )
