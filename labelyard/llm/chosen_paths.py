"""Candidate generation for set similarity joins using chosen-path trees.

Implements the algorithm of Christiani, Pagh and Sivertsen (2018), with one Spark pass per level.
Each tree's root contains all sets. Every branch of a node selects a few MinHash tokens by hashing
the path so far, and routes sets that match on those tokens to the same child. The branching factor
is high enough for similar pairs to share some path at any depth, while others separate quickly.

Branching stops at a *leaf*. In a small leaf, all MinHash signatures are compared pairwise. A
*dense* leaf is a large node whose members are too similar to benefit from further splitting, so
all of them become candidates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from labelyard.llm.groups import apply_to_groups
from labelyard.llm.rows import semi_join_ids
from labelyard.llm.shingles import SIGNATURE_SIZE, count_matching_tokens
from labelyard.operators.relations import union_all
from labelyard.storage.scratch import materialize

# Number of tokens sampled to estimate the mean similarity within a large node.
_PROBED_TOKENS = 48


@dataclass(frozen=True)
class ForestParams:
    """Forest dimensions and the minimum number of matching tokens for a candidate pair."""

    trees: int
    branches: int
    tokens_per_branch: int
    min_agreement: int


def choose_forest_params(threshold: float, recall: float) -> ForestParams:
    """Choose parameters that find a pair with similarity `threshold` with probability `recall`.

    The bound holds at any tree depth, and recall is higher for more similar pairs. The false
    negative budget is split evenly between the signature comparison and the trees.
    """
    tokens = max(n for n in range(1, 9) if n == 1 or threshold**n >= 0.4)
    branches = math.ceil(2 / threshold**tokens)
    counts = np.arange(SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_SIZE, count)) for count in counts]
    )
    pmf = (
        binomial_coeffs
        * threshold**counts
        * (1 - threshold) ** (SIGNATURE_SIZE - counts)
    )
    max_miss_rate = (1 - recall) / 2
    min_agreement = int(np.searchsorted(np.cumsum(pmf), max_miss_rate))

    # For each matching token count, the probability that a pair shares a path at unbounded depth.
    survival_prob = np.ones(len(counts))
    for _ in range(100):
        survival_prob = (
            1 - (1 - (counts / SIGNATURE_SIZE) ** tokens * survival_prob) ** branches
        )
    trees = 1
    while (
        trees < 64
        and (pmf * (1 - survival_prob) ** trees)[min_agreement:].sum() > max_miss_rate
    ):
        trees += 1
    return ForestParams(trees, branches, tokens, min_agreement)


def _expand_nodes(members: DataFrame, forest: ForestParams) -> DataFrame:
    def sample_token(index: int):
        position = pmod(xxhash64("node", "branch", lit(index)), lit(SIGNATURE_SIZE))
        return substring("sketch", position.cast("int") + 1, 1)

    branch = explode(sequence(lit(1), lit(forest.branches)))
    child = xxhash64(
        "node", "branch", *map(sample_token, range(forest.tokens_per_branch))
    )
    return members.withColumn("branch", branch).select(child.alias("node"), "doc_id")


def _find_shared_nodes(children: DataFrame, leaf_size: int) -> DataFrame:
    """Return multi-member nodes with their `size` and minimum id (`least`), deduplicating leaves."""
    node_stats = children.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("least"),
        bit_xor(xxhash64("doc_id")).alias("members"),
    )
    dedup_key = when(col("size") <= leaf_size, col("members")).otherwise(col("node"))
    grouped = node_stats.filter("size > 1").groupBy(dedup_key, "size", "least")
    return grouped.agg(F.min("node").alias("node")).select("node", "size", "least")


def _flag_dense_nodes(members: DataFrame, forest: ForestParams) -> DataFrame:
    """Flag each `node` as `is_dense` if its children would contain more pairs than it does.

    With a random sign assigned to each token, the squared sum over a node estimates the number of
    matching pairs (Alon, Matias and Szegedy, 1996). This gives the mean similarity in a single
    aggregation, without enumerating pairs.
    """
    bits = [
        f"count_if(hash(substring(sketch, {n + 1}, 1)) < 0)"
        for n in range(_PROBED_TOKENS)
    ]
    size = F.count("*").cast("double")
    counts = expr(f"array({', '.join(bits)})")
    nodes = members.groupBy("node").agg(size.alias("n"), counts.alias("counts"))
    n = col("n")
    matching_pairs = aggregate(
        "counts", lit(0.0), lambda acc, k: acc + (2 * k - n) ** 2 - n
    )
    density_threshold = forest.branches ** (-1 / forest.tokens_per_branch)
    is_dense = matching_pairs >= density_threshold * _PROBED_TOKENS * n * (n - 1)
    return nodes.select("node", is_dense.alias("is_dense"))


def build_leaves(
    sets: DataFrame, forest: ForestParams, leaf_size: int, seed: int
) -> DataFrame:
    """Split `sets` (`doc_id`, `sketch`) level by level until every node is a leaf or a singleton.

    Returns one row per leaf member: `node`, `least` (the leaf's minimum id), `doc_id`, `is_dense`.
    """
    roots = array(*[xxhash64(lit(seed), lit(tree)) for tree in range(forest.trees)])
    members = sets.withColumn("node", explode(roots))
    leaves = []
    while True:
        children = _expand_nodes(members, forest)
        level = materialize(
            children.join(_find_shared_nodes(children, leaf_size), "node"), "nodes"
        )
        leaves.append(
            level.filter(col("size") <= leaf_size).withColumn("is_dense", lit(False))
        )
        if (large := level.filter(col("size") > leaf_size)).isEmpty():
            break
        sets = materialize(semi_join_ids(sets, large), "crowded-sets")
        densities = materialize(
            _flag_dense_nodes(large.join(sets, "doc_id"), forest), "densities"
        )
        leaves.append(large.join(densities.filter("is_dense"), "node"))
        if (sparse_nodes := densities.filter("NOT is_dense")).isEmpty():
            break
        members = large.join(sparse_nodes, "node").join(sets, "doc_id")
    return union_all(leaves).drop("size")


def _compare_leaves(
    min_agreement: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Compare signatures within each leaf and link members to their connected component's root."""
    signatures = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )
    leaf_end = np.repeat(bounds[1:], np.diff(bounds))
    root = np.arange(len(rows))
    members, offset = root.copy(), 1
    while len(members := members[members + offset < leaf_end[members]]):
        unmerged = members[root[members] != root[members + offset]]
        matches = unmerged[
            count_matching_tokens(signatures[unmerged], signatures[unmerged + offset])
            >= min_agreement
        ]
        while len(matches := matches[root[matches] != root[matches + offset]]):
            pair_roots = root[matches], root[matches + offset]
            root[np.maximum(*pair_roots)] = np.minimum(*pair_roots)
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        offset += 1
    ids = rows["doc_id"].to_numpy()
    return pa.record_batch({"doc_id": ids, "other": ids[root]}).filter(ids != ids[root])


def find_candidate_edges(
    leaves: DataFrame, sets: DataFrame, forest: ForestParams
) -> DataFrame:
    """Return at most one edge per row of `leaves`, such that every candidate pair is connected."""
    small_leaves = (
        leaves.filter("NOT is_dense")
        .join(sets, "doc_id")
        .select("node", "doc_id", "sketch")
    )
    compare = partial(_compare_leaves, forest.min_agreement)
    edges = apply_to_groups(small_leaves, "node", compare, "doc_id long, other long")
    return edges.union(leaves.filter("is_dense").select("doc_id", "least"))
