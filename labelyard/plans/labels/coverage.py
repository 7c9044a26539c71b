"""Corrected label coverage per job, and label counts per project over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_sub,
    lead,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from labelyard.functions.dates import utc_day
from labelyard.operators.corrected_fill import CorrectedFill
from labelyard.operators.jobs import is_accepted, jobs_with_task
from labelyard.operators.live_frames import with_live_extent
from labelyard.operators.ordered import position_window
from labelyard.operators.words import explode_frames
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize


def job_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's label count and the fraction of its live frames that are labelled.

    Every job with a segment has a row. `coverage` is null if the job has no live frames.
    """
    fill = CorrectedFill.of(open_source(spark, source))
    label_counts = (
        fill.counted_words()
        .groupBy("job_id", "word")
        .agg(bit_or("frames").alias("frames"), F.sum("n_labels").alias("n_labels"))
        .groupBy("job_id")
        .agg(
            F.sum(bit_count("frames")).alias("n_labelled"),
            F.sum("n_labels").alias("n_labels"),
        )
    )
    segments = fill.jobs.filter("start_frame <= stop_frame").selectExpr(
        "job_id", "data_id", "start_frame AS first_frame", "stop_frame AS last_frame"
    )
    live_counts = with_live_extent(segments, fill.uploads).selectExpr(
        "job_id", "n_frames AS n_live"
    )
    return (
        fill.jobs.select("job_id")
        .join(live_counts, "job_id", "left")
        .join(label_counts, "job_id", "left")
        .fillna(0, ["n_live", "n_labelled", "n_labels"])
        .withColumn("coverage", try_divide("n_labelled", "n_live"))
    )


def unlabelled_frame_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive unlabelled live frames in each job, for review.

    Deleted frames neither split a run nor count towards its `n_frames`.
    """
    fill = CorrectedFill.of(open_source(spark, source))
    grouped_masks = fill.counted_words().groupBy("job_id", "data_id", "word")
    labelled_frames = explode_frames(
        grouped_masks.agg(bit_or("frames").alias("frames"))
    )
    # Each gap is bounded by labelled frames or by the frames just outside the segment.
    segment_bounds = fill.jobs.filter("start_frame <= stop_frame").selectExpr(
        "job_id",
        "data_id",
        "explode(array(start_frame - 1L, stop_frame + 1L)) AS frame",
    )
    boundaries = segment_bounds.union(labelled_frames.select(segment_bounds.columns))
    gaps = (
        position_window(["job_id"], "frame")
        .neighbours(boundaries, following={"next_post": "frame"})
        .selectExpr(
            "job_id",
            "data_id",
            "frame + 1 AS first_frame",
            "next_post - 1 AS last_frame",
        )
        .filter("first_frame <= last_frame")
    )
    return (
        with_live_extent(materialize(gaps, "gaps"), fill.uploads)
        .filter("n_frames > 0")
        .selectExpr(
            "job_id", "first_live AS first_frame", "last_live AS last_frame", "n_frames"
        )
    )


def accepted_labels_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count accepted labels per project and day, with a seven-day rolling sum and a running total.

    A job is counted on the UTC day of its last update. Days without jobs are zero-filled between
    the project's first and last such day.
    """
    tables = open_source(spark, source)
    jobs = (
        jobs_with_task(tables)
        .filter(is_accepted())
        .dropna(subset=["project_id", "updated_date"])
    )
    label_masks = CorrectedFill.of(tables, jobs).counted_words()
    label_counts = label_masks.groupBy("job_id").agg(
        F.sum("n_labels").alias("n_labels")
    )
    day = col("day")
    # After aggregation a project has one row per calendar day, so window partitions stay small.
    day_window = Window.partitionBy("project_id").orderBy("day")
    end_day = coalesce(date_sub(lead(day).over(day_window), 1), day)

    def zero_fill(count_col: str) -> Column:
        return (
            when(col("days_since") == 0, zeroifnull(count_col))
            .otherwise(0)
            .alias(count_col)
        )

    return (
        jobs.join(label_counts, "job_id", "left")
        .groupBy("project_id", utc_day(col("updated_date")).alias("day"))
        .agg(count("*").alias("n_jobs"), F.sum("n_labels").alias("n_labels"))
        .withColumn("days", sequence(day, end_day))
        .select(
            "project_id",
            "n_jobs",
            "n_labels",
            posexplode("days").alias("days_since", "day"),
        )
        .select("project_id", "day", zero_fill("n_jobs"), zero_fill("n_labels"))
        .withColumns(
            {
                "n_labels_7d": F.sum("n_labels").over(day_window.rowsBetween(-6, 0)),
                "n_labels_total": F.sum("n_labels").over(day_window),
            }
        )
    )
