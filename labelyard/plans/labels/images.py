"""Per-image aggregations of the corrected labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    sort_array,
    struct,
    when,
)

from labelyard.operators.annotations import TRACK
from labelyard.operators.corrected_fill import CorrectedFill
from labelyard.operators.images import join_images_by_mask, on_images
from labelyard.operators.words import explode_frames
from labelyard.sources import Source, open_source


def image_label_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per image with a nested array of its labels from all jobs.

    Images without labels have an empty array. Labels are ordered by kind, source_id and points.
    """
    tables = open_source(spark, source)
    # A shape or track has one class, so sorting by the whole struct gives the documented order.
    annotation = when(isnotnull("kind"), struct("kind", "source_id", "class", "points"))
    return (
        join_images_by_mask(
            CorrectedFill.of(tables).label_words(), tables.images, keep_bare=True
        )
        # Include the join keys in the grouping keys to avoid shuffling the labels again.
        .groupBy("image_id", col("path").alias("file_name"), "data_id", "block")
        .agg(
            count("kind").alias("n_labels"),
            sort_array(collect_list(annotation)).alias("annotations"),
        )
        .drop("data_id", "block")
    )


def busiest_images(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the `top` images with the most labels in each project.

    Useful for spotting unterminated tracks and duplicate saves. Ties are broken by lowest image id.
    """
    tables = open_source(spark, source)
    label_counts = (
        explode_frames(CorrectedFill.of(tables).label_words())
        .groupBy("project_id", "data_id", "frame")
        .agg(
            count("*").alias("n_labels"),
            count_if(col("kind") == TRACK).alias("n_track_labels"),
        )
    )
    rank_window = Window.partitionBy("project_id").orderBy(desc("n_labels"), "image_id")
    return (
        on_images(label_counts, tables.images.withColumnRenamed("path", "file_name"))
        # Spark pushes the row_number limit down into each task, so few rows reach the window.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select(
            "project_id", "place", "image_id", "file_name", "n_labels", "n_track_labels"
        )
    )
