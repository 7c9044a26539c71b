"""Compute a job's *live* frames: the frames in its segment that aren't deleted from its upload.

Only deleted frames are enumerated. A range's live frame count and bounds are derived from its two
endpoints, so the cost is independent of the range's length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    when,
    zeroifnull,
)

from labelyard.functions import masks
from labelyard.operators.deleted_frames import find_deleted_runs
from labelyard.operators.ordered import position_window
from labelyard.operators.words import (
    explode_frames,
    explode_range_bitmasks,
    explode_large_range_bitmasks,
    with_word_index,
)
from labelyard.storage.scratch import materialize

_NOT_DELETED_MASK = "~coalesce(deleted, 0L)"


def _build_deletion_masks(run_masks: DataFrame) -> DataFrame:
    """Return the `deleted` bitmask and the live frames bounding its runs, per data_id and word."""
    return run_masks.groupBy("data_id", "word").agg(
        bit_or("frames").alias("deleted"),
        (F.min("first_frame") - 1).alias("live_before"),
        (F.max("last_frame") + 1).alias("live_after"),
    )


def with_live_extent(ranges: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add n_frames, first_live and last_live to `ranges` (data_id, first_frame, last_frame).

    These are the range's live frame count and, if it is nonzero, the minimum and maximum live
    frame. `ranges` is evaluated several times and must not contain empty ranges.
    """
    endpoint_words = array(
        masks.word_index("first_frame"), masks.word_index("last_frame")
    )
    endpoints = ranges.filter("data_id IS NOT NULL").select(
        "data_id", explode(endpoint_words).alias("word")
    )
    run_masks = explode_range_bitmasks(find_deleted_runs(uploads))
    deletion_masks = materialize(
        _build_deletion_masks(
            run_masks.unionByName(endpoints, allowMissingColumns=True)
        ),
        "marks",
    )
    deletion_masks = position_window(["data_id"], "word").sum_before(
        deletion_masks, "n_earlier", bit_count("deleted")
    )

    def with_endpoint_columns(
        df: DataFrame, frame_column: str, *new_columns: Column
    ) -> DataFrame:
        joined = with_word_index(df, frame_column).join(
            deletion_masks, ["data_id", "word"], "left"
        )
        return joined.select(*df.columns, *new_columns)

    def live_rank(frame_column: str) -> Column:
        """Return a rank that increases by one after each live frame."""
        n_deleted = zeroifnull("n_earlier") + zeroifnull(
            masks.count_before("deleted", frame_column)
        )
        return col(frame_column) - n_deleted

    first_live = coalesce(
        masks.first_from(_NOT_DELETED_MASK, "first_frame"), "live_after"
    )
    last_live = coalesce(
        masks.last_up_to(_NOT_DELETED_MASK, "last_frame"), "live_before"
    )
    is_end_live = masks.contains(_NOT_DELETED_MASK, "last_frame").cast("int")
    n_frames = live_rank("last_frame") + is_end_live - col("_rank")
    start_columns = live_rank("first_frame").alias("_rank"), first_live.try_cast(
        "int"
    ).alias("first_live")
    end_columns = n_frames.alias("n_frames"), last_live.try_cast("int").alias(
        "last_live"
    )
    return with_endpoint_columns(
        with_endpoint_columns(ranges, "first_frame", *start_columns),
        "last_frame",
        *end_columns
    ).drop("_rank")


def live_frames(jobs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return job_id, frame and prev_frame (the job's previous live frame) for every live frame."""
    deletion_masks = materialize(
        _build_deletion_masks(explode_range_bitmasks(find_deleted_runs(uploads))),
        "marks",
    )
    last_live = coalesce(masks.max_member(_NOT_DELETED_MASK), "live_before").alias(
        "last_earlier"
    )
    prev_word_lookup = deletion_masks.select(
        "data_id", (col("word") + 1).alias("word"), last_live
    )
    live_masks = (
        explode_large_range_bitmasks(jobs, "job_id", "start_frame", "stop_frame")
        .repartition("data_id", "word")
        .join(deletion_masks, ["data_id", "word"], "left")
        .join(prev_word_lookup, ["data_id", "word"], "left")
        .withColumn("live", masks.subtract_mask("frames", "deleted"))
    )
    prev_candidate = coalesce(
        masks.last_before("live", "frame"), "last_earlier", expr("word * 64 - 1")
    )
    prev_frame = when(prev_candidate >= col("start_frame"), prev_candidate).cast("int")
    return explode_frames(live_masks, "live").select(
        "job_id", "frame", prev_frame.alias("prev_frame")
    )
