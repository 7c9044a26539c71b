"""Joins that resolve static shapes and track keyframes to image files and class names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from labelyard.operators.images import on_images
from labelyard.sources import Tables

# Values of the `kind` column in DataFrames that contain both annotation types.
SHAPE, TRACK = "shape", "track"


def _union_annotations(
    shapes: DataFrame, keyframes: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = ("label_id", "frame", "points", *extra_cols)
    shapes = shapes.select(
        lit(SHAPE).alias("kind"), col("shape_id").alias("row_id"), *columns
    )
    return shapes.union(keyframes.select(lit(TRACK), "keyframe_id", *columns))


def all_annotations(tables: Tables) -> DataFrame:
    """Union all shapes and keyframes as kind, row_id, label_id, frame, points and job_id.

    A keyframe takes its label and job from its track. Both are null if the track is missing.
    """
    keyframes = tables.keyframes.join(tables.tracks, "track_id", "left")
    return _union_annotations(tables.shapes, keyframes, "job_id")


def get_job_shapes(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Return the static shapes of `jobs`, each with the columns of its job."""
    return tables.shapes.join(jobs, "job_id")


def get_job_keyframes(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Return the keyframes of `jobs`, each with the columns of its track and its job."""
    # Join tracks to jobs first, so that the much larger keyframes table is joined only once.
    return tables.keyframes.join(tables.tracks.join(jobs, "job_id"), "track_id")


def get_job_annotations(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows of `all_annotations` that belong to `jobs`, with the columns of their job."""
    return _union_annotations(
        get_job_shapes(jobs, tables), get_job_keyframes(jobs, tables), *jobs.columns
    )


def join_labels_and_images(annotations: DataFrame, tables: Tables) -> DataFrame:
    """Join annotations to images on data_id and frame, and to labels for the class `name`.

    Returns one row per annotation and matching image. Those with no label or image are dropped.
    """
    return on_images(annotations, tables.images).join(tables.labels, "label_id")
