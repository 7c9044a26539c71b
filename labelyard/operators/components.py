"""Distributed connected components for graphs that are too large for one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), whose iteration count grows only logarithmically with
the longest path. Between iterations, each task contracts its own partition locally. Linked rows
tend to have nearby IDs, so this usually resolves most of the graph in one pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
    zeroifnull,
)

from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.storage.scratch import materialize, stores_result

# Number of links that a task contracts at a time, which bounds its memory usage.
_CHUNK_LINKS = 2_000_000


def _contract_locally(links: DataFrame, chunk_links: int) -> DataFrame:
    """Within each chunk of links, link every node to the minimum node of its component."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [chunk["node"].to_numpy(), chunk["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        is_leaf = root != np.arange(len(nodes))
        return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= chunk_links:
                yield contract_chunk(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield contract_chunk(buffer)

    return links.mapInArrow(contract_partition, "node long, parent long")


def _symmetrize(links: DataFrame) -> DataFrame:
    forward = struct("node", col("parent").alias("neighbour"))
    backward = struct(col("parent").alias("node"), col("node").alias("neighbour"))
    return links.select(inline(array(forward, backward)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours = (
        _symmetrize(links)
        .groupBy(col("node").alias("parent"))
        .agg(F.min("neighbour").alias("least"))
    )
    joined = links.join(prepare_skew_join_lookup(min_neighbours, "parent"), "parent")
    return joined.select("node", least("parent", "least").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its minimum parent."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    relinked_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = links.join(prepare_skew_join_lookup(min_parents, "node"), "node")
    return joined.select(
        relinked_node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one link."""
    has_parent = F.min("neighbour") < col("node")
    nodes = (
        _symmetrize(links)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("inner"))
    )
    return nodes.filter("inner").isEmpty()


def _edges_to_links(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return links.filter(col("node") != col("parent"))


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edges within each partition, preserving connectivity, without a shuffle."""
    return _contract_locally(_edges_to_links(edges), _CHUNK_LINKS)


@stores_result
def least_reachable(edges: DataFrame, chunk_links: int = _CHUNK_LINKS) -> DataFrame:
    """Return each `node` that can reach a smaller one, with the minimum such node as `parent`.

    `edges` has two columns of 64-bit IDs.
    """
    links = _edges_to_links(edges).distinct()
    while (links := materialize(links, "links")).count() > chunk_links:
        partitioned = links.repartitionByRange("node", "parent")
        links = materialize(_contract_locally(partitioned, chunk_links), "links")
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))
    # The remaining links fit in one chunk, so a single local contraction is enough.
    return _contract_locally(links.coalesce(1), chunk_links)


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_links: int = _CHUNK_LINKS
) -> DataFrame:
    """Return `node`, `component` (the component's minimum node ID) and the component's `size`.

    `nodes` has one column of distinct 64-bit IDs, and `edges` has two columns of those IDs.
    """
    links = least_reachable(edges, chunk_links)
    leaf_counts = links.groupBy(col("parent").alias("component")).count()
    return (
        nodes.toDF("node")
        .join(links, "node", "left")
        .select("node", coalesce("parent", "node").alias("component"))
        .join(prepare_skew_join_lookup(leaf_counts, "component"), "component", "left")
        .select("node", "component", (zeroifnull("count") + 1).alias("size"))
    )
