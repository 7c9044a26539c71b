"""Verify near-duplicate links on full shingle sets, without enumerating all pairs in a group.

Texts are distributed to *tiles* of bounded size. A task finds the connected components of a tile
and returns a spanning forest of verified links. It skips pairs already known to be connected, so a
thousand near-duplicates cost about a thousand comparisons.

Member rows have `group`, `doc_id` and `weight`, the fraction of a block that the member occupies.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from labelyard.llm.groups import apply_to_groups
from labelyard.llm.shingles import (
    count_matching_tokens,
    shingle_sets,
    minhash_signature,
)
from labelyard.operators.relations import prepare_skew_join_lookup


@dataclass(frozen=True)
class SimilarityRule:
    """Jaccard criteria for a link, and the minimum MinHash token matches needed to check a pair."""

    shingle_words: int
    threshold: Fraction
    min_agreement: int


def _meets_jaccard_threshold(
    query: np.ndarray, candidates: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    sizes = np.array([len(candidate) for candidate in candidates])
    flattened = np.concatenate(candidates)
    is_shared = query.take(np.searchsorted(query, flattened), mode="clip") == flattened
    overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return (
        overlap * threshold.denominator
        >= (len(query) + sizes - overlap) * threshold.numerator
    )


def _link_tiles(
    rule: SimilarityRule, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    sets = list(shingle_sets(rows["text"], rule.shingle_words))
    signatures = np.array([minhash_signature(shingles) for shingles in sets])
    ids, component, is_query, is_candidate = (
        np.array(rows[name]) for name in ("doc_id", "component", "asks", "answers")
    )
    is_candidate &= [len(shingles) > 0 for shingles in sets]
    links = []
    for start, end in pairwise(bounds):
        labels = component[start:end]
        for row in start + np.flatnonzero(is_query[start:end]):
            is_candidate[row] = False
            candidates = start + np.flatnonzero(
                is_candidate[start:end] & (labels != component[row])
            )
            candidates = candidates[
                count_matching_tokens(signatures[candidates], signatures[row])
                >= rule.min_agreement
            ]
            if len(candidates) and len(sets[row]):
                candidates = candidates[
                    _meets_jaccard_threshold(
                        sets[row], [sets[i] for i in candidates], rule.threshold
                    )
                ]
                matched_components, first_indices = np.unique(
                    component[candidates], return_index=True
                )
                links += [
                    (ids[row], dst_id) for dst_id in ids[candidates[first_indices]]
                ]
                labels[np.isin(labels, matched_components)] = component[row]
    src_ids, dst_ids = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"doc_id": src_ids, "other": dst_ids})


def confirm_links(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Within each `tile`, link query rows (`asks`) to similar candidate rows (`answers`).

    Rows in the same `component` are already connected. Returns `doc_id` and `other`.
    """
    rows = tiles.select("tile", "doc_id", "component", "asks", "answers").join(
        texts, "doc_id"
    )
    return apply_to_groups(
        rows, "tile", partial(_link_tiles, rule), "doc_id long, other long"
    )


def _block(salt: Column, n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", salt), col(n_blocks_col))


def build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into `n_blocks` tiles, using two salts if it exceeds one block.

    The two partitionings overlap, so the blocks of a near-duplicate group merge into one component.
    """
    sizes = members.groupBy("group").agg(ceil(F.sum("weight")).alias("n_blocks"))
    salts = sequence(lit(1), least(col("n_blocks"), lit(2)).cast("int"))
    salted = members.join(prepare_skew_join_lookup(sizes, "group"), "group").withColumn(
        "deal", explode(salts)
    )
    tile = xxhash64("group", "deal", _block(col("deal"), "n_blocks"))
    roles = {"component": col("doc_id"), "asks": lit(True), "answers": lit(True)}
    return salted.withColumns({"tile": tile, **roles})


def find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Find the groups whose members span more than one `component`.

    Returns each `group` with its largest component by weight (`main`), that component's block
    count (`main_blocks`), and the block count of the remaining members (`stray_blocks`).
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight")).cast("long").alias("main_blocks"),
        ceil(F.sum("weight") - F.max("weight")).cast("long").alias("stray_blocks"),
    )
    return groups.filter("stray_blocks > 0")


def build_remaining_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Pair each block outside the main component with every block in its group, itself included."""
    is_minor = col("component") != col("main")
    n_minor_blocks = col("stray_blocks")
    block = when(is_minor, _block(lit(0), "stray_blocks")).otherwise(
        n_minor_blocks + _block(lit(0), "main_blocks")
    )
    n_partners = when(is_minor, n_minor_blocks + col("main_blocks")).otherwise(
        n_minor_blocks
    )
    partner = explode(sequence(lit(0), n_partners - 1))
    paired = members.join(
        prepare_skew_join_lookup(unresolved, "group"), "group"
    ).withColumn("partner", partner)
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    roles = {"asks": block <= col("partner"), "answers": block >= col("partner")}
    return paired.withColumns({"tile": tile, **roles})
