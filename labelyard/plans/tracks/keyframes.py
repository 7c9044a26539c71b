"""Raw keyframes as annotated, before any fill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from labelyard.operators.annotations import get_job_keyframes, join_labels_and_images
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.ordered import with_row_position
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize


def track_keyframes(spark: SparkSession, source: Source) -> DataFrame:
    """List each job's keyframes with image path and class name, numbered in frame order.

    `seq` starts at 1 and is ordered by frame, keyframe id and image id. Keyframes are kept even if
    they are marked `outside`, on a deleted frame, beyond the segment or duplicated.
    """
    tables = open_source(spark, source)
    order_cols = ["frame", "keyframe_id", "image_id"]
    output_cols = ["path", "name", "track_id", "points", "outside"]
    keyframes = join_labels_and_images(
        get_job_keyframes(jobs_with_task(tables), tables), tables
    )
    keyframes = materialize(
        keyframes.select("job_id", *order_cols, *output_cols), "keyframes"
    )
    numbered = with_row_position(keyframes, ["job_id"], order_cols, "place")
    return numbered.select(
        "job_id", (col("place") + 1).alias("seq"), *output_cols, "frame"
    )


def frame_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each job's keyframes by frame, listing the visible tracks and those marked `outside`.

    A track with conflicting keyframes is in both lists; one with a null flag is in neither.
    """
    tables = open_source(spark, source)

    def collect_track_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("track_id"))))

    return (
        tables.keyframes.join(tables.tracks, "track_id")
        .groupBy("job_id", "frame")
        .agg(
            count("*").alias("n_keyframes"),
            collect_track_ids(~col("outside")).alias("visible_tracks"),
            collect_track_ids(col("outside")).alias("leaving_tracks"),
        )
    )
