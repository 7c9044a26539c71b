"""Cluster bounding boxes into a few representative sizes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    floor,
    log,
    struct,
)

from labelyard.functions import boxes
from labelyard.operators.outlines import filter_valid_points
from labelyard.operators.relations import empty_table, literal_table
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize

Size = tuple[float, float]

# Before k-means, sizes are binned into grid cells of this width in log space (about 3 percent).
_GRID_CELL_SIZE = 1 / 32


def _squared_log_distances(centroids: list[Size]) -> Column:
    """Return a row's squared log-space distance to each centroid. Centroids are in pixels."""
    x, y = col("x"), col("y")
    offsets = [
        (x - math.log(width), y - math.log(height)) for width, height in centroids
    ]
    return array(*[dx * dx + dy * dy for dx, dy in offsets])


def _fit_k_means(sizes: DataFrame, n_clusters: int) -> list[Size]:
    """Fit centroids on weighted grid cells, so the training set doesn't grow with shape count."""
    cells = materialize(
        sizes.groupBy(
            floor(col("x") / _GRID_CELL_SIZE), floor(col("y") / _GRID_CELL_SIZE)
        )
        .agg(array(avg("x"), avg("y")).alias("features"), F.count("*").alias("weight"))
        .select(array_to_vector("features").alias("features"), "weight"),
        "size-cells",
    )
    if cells.isEmpty():
        return []
    model = KMeans(
        k=n_clusters, weightCol="weight", tol=_GRID_CELL_SIZE / 2, seed=0
    ).fit(cells)
    return [(math.exp(x), math.exp(y)) for x, y in model.clusterCenters()]


def _count_shapes_per_cluster(
    sizes: DataFrame, centroids: list[Size]
) -> dict[Size, int]:
    """Count the shapes nearest to each centroid, ordered by area. Empty clusters are omitted."""
    centroids = sorted(
        set(centroids), key=lambda centroid: (centroid[0] * centroid[1], centroid[0])
    )
    distances = _squared_log_distances(centroids)
    counts = (
        sizes.groupBy(array_position(distances, array_min(distances))).count().collect()
    )
    return {centroids[position - 1]: count for position, count in sorted(counts)}


def _find_farthest_size(sizes: DataFrame, centroids: list[Size]) -> Size | None:
    """Return the size farthest from its nearest centroid, or None if every size is a centroid."""
    distance = array_min(_squared_log_distances(centroids)).alias("distance")
    farthest = sizes.agg(F.max(struct(distance, "width", "height"))).first()[0]
    return (farthest.width, farthest.height) if farthest.distance > 1e-28 else None


def box_size_clusters(
    spark: SparkSession, source: Source, n_clusters: int = 8
) -> DataFrame:
    """Group box sizes into `n_clusters` clusters and count the static shapes in each.

    Distances use log width and log height, so a few pixels matter for a small box but not for a
    large one. Clusters are numbered from 1 by area and are never empty. Fewer than `n_clusters`
    are returned only if there are fewer distinct sizes.
    """
    box = col("box")
    sizes = (
        filter_valid_points(open_source(spark, source).shapes)
        .select(boxes.width(box).alias("width"), boxes.height(box).alias("height"))
        .filter("width > 0 AND height > 0")
    )
    sizes = materialize(sizes, "box-sizes").withColumns(
        {"x": log("width"), "y": log("height")}
    )

    centroids = _fit_k_means(sizes, n_clusters)
    if not centroids:
        return empty_table(
            spark, "cluster int, width double, height double, n_shapes bigint"
        )
    clusters = _count_shapes_per_cluster(sizes, centroids)
    while len(clusters) < n_clusters and (
        new_centroid := _find_farthest_size(sizes, list(clusters))
    ):
        clusters = _count_shapes_per_cluster(sizes, [*clusters, new_centroid])

    widths, heights = zip(*clusters)
    return literal_table(
        spark,
        cluster=range(1, len(clusters) + 1),
        width=widths,
        height=heights,
        n_shapes=list(clusters.values()),
    ).withColumn("cluster", col("cluster").cast("int"))
