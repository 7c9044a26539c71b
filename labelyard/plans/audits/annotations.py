"""Audits for misplaced, duplicate or conflicting shapes and keyframes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from labelyard.operators.annotations import get_job_annotations
from labelyard.operators.deleted_frames import DeletedFrames
from labelyard.operators.jobs import jobs_with_segment
from labelyard.sources import Source, open_source


def dead_frame_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Find shapes and keyframes outside their job's segment or on deleted frames.

    The legacy exports don't filter them out. The reason is `out_of_range`, or else `deleted`.
    """
    tables = open_source(spark, source)
    in_range = col("frame").between(col("start_frame"), col("stop_frame"))
    return (
        DeletedFrames.of(tables.uploads)
        .flag(get_job_annotations(jobs_with_segment(tables), tables))
        .withColumn(
            "reason", when(~in_range, "out_of_range").when(col("deleted"), "deleted")
        )
        .filter(col("reason").isNotNull())
        .select("kind", "row_id", "job_id", "frame", "reason")
    )


def keyframe_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find frames on which a track has multiple keyframes, and classify each conflict.

    The conflict is `visibility` if the keyframes disagree on `outside`, `repeat` if they are all
    duplicates, and `content` otherwise.
    """
    outside = col("outside")
    conflict = (
        when(bool_or(outside) & bool_or(~outside), "visibility")
        .when(count("*") == 1, "repeat")
        .otherwise("content")
    )
    return (
        open_source(spark, source)
        .keyframes.groupBy("track_id", "frame", "outside", "points")
        .agg(count("*").alias("n_copies"), F.max("keyframe_id").alias("keyframe_id"))
        .groupBy("track_id", "frame")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_variants"),
            F.max("keyframe_id").alias("latest_id"),
            conflict.alias("conflict"),
        )
        .filter(col("n_rows") > 1)
    )


def repeated_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Find static shapes that were saved more than once and so are duplicated in every export.

    Duplicates match on job, label, frame and the exact points string.
    """
    dedup_keys = ["job_id", "label_id", "frame", "points"]
    return (
        open_source(spark, source)
        .shapes.groupBy(*dedup_keys)
        .agg(
            F.min("shape_id").alias("first_id"),
            F.max("shape_id").alias("last_id"),
            count("*").alias("n_copies"),
        )
        .filter(col("n_copies") > 1)
        .select("first_id", *dedup_keys, "last_id", "n_copies")
    )
