"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are ordered by a seeded hash, and a distributed prefix
sum of their sizes finds the cutoff. A source smaller than its budget is upsampled with full epochs,
followed by one partial epoch that may end mid-document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
)

from labelyard.errors import InvalidRequest
from labelyard.llm.columns import WORD_PATTERN, seeded_uniform, text_or_empty
from labelyard.llm.prefix_sums import with_prefix_sums
from labelyard.llm.rows import sampling_key, row_key, unpack_rows, join_documents
from labelyard.storage.scratch import materialize, stores_result


def _source_target(sources: DataFrame, volume: float, max_epochs: float) -> Column:
    """Return each source's target: its weight times a shared scale factor, up to its epoch cap.

    Uses water-filling: excess budget from capped sources is redistributed to the others until no
    further source reaches its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum(size), F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        new_scale = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if new_scale <= scale:
            return least(weight * scale, cap)
        scale = new_scale


@stores_result
def _plan(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    if volume < 0 or max_epochs < 0:
        raise InvalidRequest("The volume and the number of epochs can't be negative.")
    stratum = struct("source").alias("stratum")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(row_key(docs).alias("key"), stratum, size), "mix-sizes"
    )

    source_weights = weights.groupBy(stratum).agg(F.max("weight").alias("weight"))
    sources = materialize(
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stratum", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0))),
        "mix-sources",
    )
    targets = sources.withColumn("target", _source_target(sources, volume, max_epochs))

    randomized = doc_sizes.withColumn("turn", seeded_uniform(seed, sampling_key("key")))
    prefix_sums = with_prefix_sums(
        randomized, ["stratum"], "turn", ["key"], col("size")
    )
    full_epochs = expr("budget div greatest(source_size, 1)")
    remaining_budget = col("budget") - full_epochs * col("source_size") - col("before")
    partial_epoch_words = greatest(least(remaining_budget, col("size")), lit(0))
    n_sampled = full_epochs * col("size") + partial_epoch_words
    return (
        prefix_sums.join(targets, "stratum")
        .withColumn("budget", F.round("target").cast("long"))
        .select(
            "key",
            "stratum.source",
            "size",
            "source_size",
            "target",
            n_sampled.alias("taken"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row, summed over all epochs.

    `weights` has the columns `source` and `weight`. A budget of `volume` times the corpus word
    count is split by weight, with each source capped at `max_epochs` times its own size. If all
    sources are capped, the mix is smaller than requested. Returns `doc_id`, `source`, `size` (in
    words), `source_size`, `target` and `taken`, which sums to the rounded target for each source.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    if a source has several weights, the largest is used. Duplicate rows and rows with a null id are
    treated like any other row.
    """
    plan = _plan(docs, weights, volume, max_epochs, seed)
    return plan.select("key.doc_id", *plan.drop("key").columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Apply the `plan_mix` plan, returning each row of `docs` once per epoch that samples it.

    At most one row per source is truncated, after the word that exhausts the budget. Documents with
    no words contribute nothing and are excluded.
    """
    plan = _plan(docs, weights, volume, max_epochs, seed).filter("taken > 0")
    epochs = sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    copies = join_documents(plan, docs).withColumn("epoch", explode(epochs))

    text = col("row.text")
    n_words = col("taken") - col("epoch") * col("size")
    truncated = array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
    text = when(n_words < col("size"), truncated).otherwise(text)
    return unpack_rows(copies.withColumn("text", text), "text")
