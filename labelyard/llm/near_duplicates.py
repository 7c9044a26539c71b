"""Group near-duplicate documents with a chosen-path similarity join on MinHash signatures.

1. Compute a signature for each text, and deduplicate documents with identical shingle sets.
2. Find candidate pairs with chosen-path trees. Their connected components form *candidate groups*.
   Most documents belong to no group and are resolved without shuffling their text.
3. Co-locate the texts of each candidate group, and verify links against the full shingle sets.
4. Process groups too large for one task in overlapping blocks. Only members left outside the
   group's main component are then compared with all other members.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from labelyard.errors import InvalidRequest
from labelyard.llm import set_links
from labelyard.llm.chosen_paths import (
    find_candidate_edges,
    choose_forest_params,
    build_leaves,
)
from labelyard.llm.rows import semi_join_ids, anti_join_ids
from labelyard.llm.shingles import shingle_sets, minhash_signature
from labelyard.llm.words import map_texts
from labelyard.operators.components import least_reachable
from labelyard.storage.scratch import materialize, stores_result

# A document with more shingles than this counts as multiple documents when sizing blocks.
_TYPICAL_SHINGLE_COUNT = 1024

# Minimum block size when shrinking blocks to balance load across tasks.
_MIN_BLOCK_DOCS = 64

# With more blocks of unmatched members, a text would be copied to more tiles than it has leaves.
_LARGE_GROUP_BLOCKS = 32


def _compute_signatures(width: int, texts: pa.Array) -> Iterator[tuple]:
    for shingles in shingle_sets(texts, width):
        yield len(shingles), xxhash.xxh3_128_digest(shingles), minhash_signature(
            shingles
        ).tobytes()


def _with_block_weights(members: DataFrame, block_docs: int) -> DataFrame:
    """Replace `n_shingles` with `weight`, the fraction of a block that each member occupies.

    Block size is capped at the average number of members per partition to avoid stragglers.
    """
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_docs = min(block_docs, max(members.count() // n_partitions, _MIN_BLOCK_DOCS))
    relative_size = greatest(col("n_shingles") / _TYPICAL_SHINGLE_COUNT, lit(1))
    weight = least(relative_size / block_docs, lit(1))
    # Decimal weights keep the block count deterministic across task retries.
    return members.withColumn("weight", weight.cast("decimal(8, 7)")).drop("n_shingles")


def _with_components(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _build_pending_tiles(members: DataFrame, leaves: DataFrame) -> DataFrame | None:
    """Return tiles for the candidate pairs still in different components, or None if none remain.

    A group with most members outside its main component is a sparse chain, not a dense cluster of
    duplicates. Its small leaves are compared individually, and only its dense part as a whole.
    """
    unresolved = materialize(set_links.find_unresolved_groups(members), "unsettled")
    max_blocks = unresolved.select(F.max("stray_blocks")).first()[0]
    if max_blocks is None:
        return None
    is_large = col("stray_blocks") > _LARGE_GROUP_BLOCKS
    tiles = set_links.build_remaining_tiles(members, unresolved.filter(~is_large))
    if max_blocks <= _LARGE_GROUP_BLOCKS:
        return tiles
    leaf_members = members.join(unresolved.filter(is_large), "group", "left_semi").join(
        leaves, "doc_id"
    )
    subgroup_id = when(col("is_dense"), col("group")).otherwise(col("node"))
    subgroups = materialize(
        leaf_members.withColumn("group", subgroup_id)
        .select(members.columns)
        .distinct(),
        "parts",
    )
    return tiles.unionByName(
        set_links.build_remaining_tiles(
            subgroups, set_links.find_unresolved_groups(subgroups)
        )
    )


def _resolve_components(
    members: DataFrame,
    leaves: DataFrame,
    texts: DataFrame,
    rule: set_links.SimilarityRule,
) -> DataFrame:
    """Verify the links in each candidate group and return their `least_reachable` components."""
    initial_tiles = materialize(set_links.build_initial_tiles(members), "tiles")
    parents = least_reachable(set_links.confirm_links(initial_tiles, texts, rule))
    split_members = initial_tiles.filter("deal = 2").select(members.columns)
    if split_members.isEmpty():
        return parents
    tiles = _build_pending_tiles(
        materialize(_with_components(split_members, parents), "divided"), leaves
    )
    if tiles is None:
        return parents
    return least_reachable(parents.union(set_links.confirm_links(tiles, texts, rule)))


@stores_result
def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 128,
    block_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Shingles are n-grams of `shingle_words` words, split on ASCII whitespace with A-Z lowercased.
    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. There are no false positives, and each link is found with probability at least
    `recall`. `component_id` is the smallest id in the connected component, and the document with
    that id is `kept`. `leaf_size` and `block_docs` limit how many signatures and texts a task
    compares at once.

    A text with too few words forms a single shingle. Null texts and texts with no words are never
    linked. Neither are rows with a null id, which are kept and have a null `component_id`. Rows
    that share an id count as one document, with the links of all their texts.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < recall < 1:
        raise InvalidRequest(
            "Shingles need a word; threshold and recall lie between 0 and 1."
        )
    forest_params = choose_forest_params(threshold, recall)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    rule = set_links.SimilarityRule(
        shingle_words, exact_threshold, forest_params.min_agreement
    )

    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    signature_col = map_texts(
        partial(_compute_signatures, shingle_words),
        "n_shingles long, digest binary, sketch binary",
        "sketch_sets",
    )
    signatures = docs.select("doc_id", signature_col.alias("set")).select(
        "doc_id", "set.*"
    )
    signatures = materialize(signatures, "sketches")
    first_doc = F.min(struct("doc_id", "n_shingles", "sketch")).alias("first")
    unique_sets = (
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(first_doc)
    )
    unique_sets = materialize(unique_sets.select("digest", "first.*"), "sets")

    leaves = build_leaves(unique_sets, forest_params, leaf_size, seed)
    groups = least_reachable(find_candidate_edges(leaves, unique_sets, forest_params))
    groups = groups.select(explode(array("node", "parent")), "parent").toDF(
        "doc_id", "group"
    )
    members = (
        groups.distinct()
        .join(unique_sets, "doc_id")
        .select("doc_id", "group", "n_shingles")
    )
    members = _with_block_weights(materialize(members, "neighbourhoods"), block_docs)
    texts = materialize(semi_join_ids(docs, members).distinct(), "near-texts")
    parents = _resolve_components(members, leaves, texts, rule)

    components = _with_components(unique_sets, parents).select("digest", "component")
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return signatures.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one copy of each document marked `kept` in `groups`, from `group_near_duplicates`."""
    retained_docs = anti_join_ids(docs, groups.filter("NOT kept"))
    if groups.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_docs
    return retained_docs.dropDuplicates(["doc_id", "text"])
