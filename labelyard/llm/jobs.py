"""The corpus operators with their production settings, applied to a folder of Parquet tables.

The folder holds `documents` (`doc_id`, `text`, `source`), `labels` (`doc_id`, `toxic`), `benchmark`
(`item_id`, `text`), `pages` (`page_id`, `url`) and reviewed `findings` (`candidate`, `before`,
`after`, `path`, `is_secret`). A job needs only the tables that it reads, and covers all their rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    zeroifnull,
)

from labelyard.llm import quality_rules
from labelyard.llm.columns import text_or_empty
from labelyard.llm.decontamination import find_leaks
from labelyard.llm.language_model import score_texts, train_class_model
from labelyard.llm.line_dedup import apply_bitmaps, keep_bitmaps
from labelyard.llm.mixing import plan_mix
from labelyard.llm.near_duplicates import group_near_duplicates
from labelyard.llm.secret_scan import scan_secrets, train_secret_model
from labelyard.llm.sharding import assign_shards
from labelyard.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from labelyard.llm.url_filter import ALLOW, BLOCK, build_index, classify_urls
from labelyard.operators.numbering import number_in_order
from labelyard.operators.relations import literal_table
from labelyard.session import JOIN_SETTINGS, apply_default_settings
from labelyard.storage.scratch import materialize

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

N_SHARDS = 8

# Texts with a toxicity score at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3

# Weights are assigned round-robin. The mix targets 150% of the corpus, up to two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME, MIX_EPOCHS = 1.5, 2

# Python tasks process half a megabyte of text at a time, so larger batches only waste memory.
_SPARK_SETTINGS = {**JOIN_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the default Spark settings and read the table `name` from a corpus folder."""
    apply_default_settings(spark, _SPARK_SETTINGS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` is in the given holdout fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the folder's labels for `docs`, holding out 25% for evaluation."""
    return train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_in_fold(2, 4))
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    weight_index = (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    numbered = number_in_order(sources, ["is_null", "source"], "place")
    return numbered.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`. URLs that match no rule are allowed."""
    hosts, paths, verdicts = zip(*URL_RULES)
    index = build_index(literal_table(spark, host=hosts, path=paths, verdict=verdicts))
    classified = classify_urls(read_table(spark, folder, "pages"), index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Classify candidate secrets with a random forest trained on the reviewed `findings`.

    If the documents have no `path` column, `source` is used as the path.
    """
    docs = read_table(spark, folder, "documents")
    model = train_secret_model(read_table(spark, folder, "findings"))
    return scan_secrets(docs, model, "path" if "path" in docs.columns else "source")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of `N_SHARDS` shards and report its text's size and checksum.

    `size` is the UTF-8 byte length plus one separator. `law` is the sharding strategy: equal row
    counts. Adding a shard therefore redistributes all rows, so `grown_shard` is always null.
    """
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", size, checksum
    )
    return assign_shards(materialize(docs, "checksums"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for each document and apply the cascade of quality rules.

    `base_failed` flags documents that are too short or repetitive, regardless of the other rules.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    steps = quality_rules.plan_cascade(docs, report=metrics)
    results = quality_rules.apply_cascade(docs, steps, metrics)
    base_failed = quality_rules.TOO_SHORT.rejects(
        results
    ) | quality_rules.REPETITIVE.rejects(results)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels of `held_out` documents are not used in training."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, toxicity_model(spark, folder, docs)).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based model trained on all but the `held_out` 20%."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 5)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Transitively group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and hash the remaining text.

    Only the newest document (largest `doc_id`) keeps a shared line.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs, largest_id_keeps=True))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, source_weights(docs), MIX_VOLUME, MIX_EPOCHS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination and the item with the highest coverage."""
    docs = read_table(spark, folder, "documents")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    leak_stats = leaks.groupBy(struct("doc_id").alias("doc")).agg(
        count("*").alias("n_items"),
        F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select(struct("doc_id").alias("doc"))
        .join(leak_stats, "doc", "left")
        .select(
            "doc.doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            zeroifnull("coverage").alias("coverage"),
        )
    )


# Jobs that return one output row per input row.
ROW_REPORTS = {
    job.__name__: job
    for job in (
        url_verdicts,
        quality_verdicts,
        toxicity_scores,
        language_scores,
        duplicate_groups,
        deduplicated_lines,
        benchmark_leaks,
        source_mix,
        shard_manifest,
    )
}
JOBS = {**ROW_REPORTS, "secret_findings": secret_findings}
