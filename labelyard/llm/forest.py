"""A random forest that MLlib trains and a built-in expression evaluates."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    from_json,
    lit,
    transform,
    when,
)

from labelyard.llm.columns import bind
from labelyard.storage.scratch import make_scratch_folder

_NODES_SCHEMA = (
    "array<struct<feature: int, limit: double, low: int, high: int, share: double>>"
)


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees in one list. A leaf has a `share` of positives and leads to itself."""

    nodes: tuple[dict, ...]
    roots: tuple[int, ...]
    depth: int

    def probability(self, features: Column) -> Column:
        """The mean share of positives in the leaves that an array of features leads to."""
        nodes = from_json(lit(json.dumps(self.nodes)), _NODES_SCHEMA)

        def descend(values: Column, place: Column) -> Column:
            def branch(node: Column) -> Column:
                is_low = values[node["feature"]] <= node["limit"]
                return when(is_low, node["low"]).otherwise(node["high"])

            return bind(nodes[place], branch)

        def leaf(values: Column, root: Column) -> Column:
            levels = array_repeat(lit(0), self.depth)
            return nodes[
                aggregate(levels, root, lambda place, _: descend(values, place))
            ]

        def total(values: Column) -> Column:
            shares = transform(
                lit(list(self.roots)), lambda root: leaf(values, root)["share"]
            )
            return aggregate(shares, lit(0.0), lambda so_far, share: so_far + share)

        return bind(features, total) / len(self.roots)


def train_forest(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> RandomForest:
    """Fit a forest to `features`, an array of doubles, and the boolean `label`.

    Without examples of both kinds, it gives everything the label that it saw, or else True.
    """
    kinds = {row.label for row in examples.select("label").distinct().collect()}
    if len(kinds) < 2:
        return RandomForest(({"share": float(all(kinds))},), (0,), 0)
    vectors = examples.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    fitted = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, seed=seed
    ).fit(vectors)

    # The saved model is a table of nodes, whose size follows from `n_trees` and `max_depth`.
    folder = f"{make_scratch_folder(examples.sparkSession, 'forest')}/model"
    fitted.save(folder)
    saved = examples.sparkSession.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.*"
    )
    nodes, roots = [], []
    for node in sorted(saved.collect(), key=lambda row: (row.treeID, row.id)):
        if node.id == 0:
            roots.append(len(nodes))
        is_leaf = node.leftChild < 0
        nodes.append(
            {
                "feature": max(node.split.featureIndex, 0),
                "limit": 0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
                "low": roots[-1] + (node.id if is_leaf else node.leftChild),
                "high": roots[-1] + (node.id if is_leaf else node.rightChild),
                "share": node.impurityStats[1] / sum(node.impurityStats),
            }
        )
    return RandomForest(tuple(nodes), tuple(roots), max_depth)
