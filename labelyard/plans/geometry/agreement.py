"""Annotation agreement between pairs of jobs on their shared frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    collect_list,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from labelyard.functions import masks
from labelyard.operators.box_matching import (
    with_index_cell,
    join_matches,
    explode_cross_owner_cells,
)
from labelyard.operators.outlines import filter_valid_points
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.operators.words import explode_range_bitmasks, with_word_index
from labelyard.sources import Source, Tables, open_source
from labelyard.storage.scratch import materialize

_MATCH_KEYS = ["task_id", "frame", "label_id"]


def _get_overlapping_frames(tables: Tables) -> DataFrame:
    """Return the `frames` each job shares with a `partner` job in its task, per bitmask word.

    Two ranges overlap if the later start falls within the other range, so each start is joined only
    to the ranges that span its word. Every pair is emitted in both directions.
    """
    jobs = tables.jobs.join(tables.segments, "segment_id").filter(
        "start_frame <= stop_frame"
    )
    jobs = jobs.select(
        "task_id", struct("start_frame", "job_id", "stop_frame").alias("early")
    )
    starts = with_word_index(
        jobs.withColumnRenamed("early", "late"), "late.start_frame"
    )
    job_pairs = stack(
        lit(2), "early.job_id", "late.job_id", "late.job_id", "early.job_id"
    )
    return explode_range_bitmasks(
        explode_range_bitmasks(jobs, "early.start_frame", "early.stop_frame")
        .join(starts, ["task_id", "word"])
        .filter("early < late AND late.start_frame <= early.stop_frame")
        .select(
            "task_id",
            job_pairs.alias("job_id", "partner"),
            col("late.start_frame").alias("first_frame"),
            least("early.stop_frame", "late.stop_frame").alias("last_frame"),
        )
    ).drop("first_frame", "last_frame")


def _count_boxes_on_shared_frames(tables: Tables, overlaps: DataFrame) -> DataFrame:
    """Count each job's occurrences of each box on frames that it shares with any other job."""
    job_masks = overlaps.groupBy("job_id", "word", "task_id").agg(
        bit_or("frames").alias("frames")
    )
    shapes = with_word_index(tables.shapes).join(job_masks, ["job_id", "word"])
    shapes = shapes.filter(masks.contains("frames", "frame"))
    return filter_valid_points(shapes).groupBy("job_id", *_MATCH_KEYS, "box").count()


def _count_drawn_boxes(overlaps: DataFrame, box_counts: DataFrame) -> DataFrame:
    """Count the shared frames and the job's boxes on them, per job_id, partner and bitmask word."""
    counts_by_word = (
        with_word_index(
            box_counts.groupBy("job_id", "frame").agg(F.sum("count").alias("count"))
        )
        .groupBy("job_id", "word")
        .agg(
            collect_list(struct(masks.bit_mask("frame").alias("bit"), "count")).alias(
                "tallies"
            )
        )
    )
    # A word has at most 64 per-frame counts, so the cost per pair is independent of the box count.
    shared_counts = F.filter(
        "tallies", lambda entry: entry["bit"].bitwiseAND(col("frames")) != 0
    )
    n_drawn = aggregate(
        shared_counts["count"], lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return overlaps.join(
        prepare_skew_join_lookup(counts_by_word, "word"), ["job_id", "word"], "left"
    ).select(
        "job_id",
        "partner",
        bit_count("frames").alias("n_frames"),
        n_drawn.alias("n_drawn"),
    )


def _count_matched_boxes(box_counts: DataFrame) -> DataFrame:
    """Return job_id, partner and the occurrence count of each box matched in the partner job."""
    indexed_boxes = with_index_cell(box_counts)
    probes = explode_cross_owner_cells(box_counts, indexed_boxes, _MATCH_KEYS, "job_id")
    return (
        join_matches(probes, indexed_boxes, [*_MATCH_KEYS, "job_id"], "left_semi")
        .select("visitor", *box_counts.columns)
        .distinct()
        .select("visitor", "job_id", "count")
        .toDF("job_id", "partner", "n_matched")
    )


def overlap_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between pairs of jobs in a task on their shared frames.

    `n_a` and `n_b` count each job's static shapes with valid points on those frames. A shape is
    matched if the other job has one with the same frame and label and an IoU of at least 0.5.
    """
    tables = open_source(spark, source)
    overlaps = materialize(_get_overlapping_frames(tables), "common-frames")
    box_counts = materialize(
        _count_boxes_on_shared_frames(tables, overlaps), "shared-boxes"
    )
    is_job_a = col("job_id") < col("partner")
    metric_specs = {
        "n_frames": ("n_frames", is_job_a),
        "n_a": ("n_drawn", is_job_a),
        "n_b": ("n_drawn", ~is_job_a),
        "n_matched_a": ("n_matched", is_job_a),
        "n_matched_b": ("n_matched", ~is_job_a),
    }
    aggregations = [
        zeroifnull(F.sum(when(condition, col(count_col)))).alias(name)
        for name, (count_col, condition) in metric_specs.items()
    ]
    pair_cols = ("job_id", "partner")
    return (
        _count_drawn_boxes(overlaps, box_counts)
        .unionByName(_count_matched_boxes(box_counts), allowMissingColumns=True)
        .groupBy(least(*pair_cols).alias("job_a"), greatest(*pair_cols).alias("job_b"))
        .agg(*aggregations)
    )
