"""Live frames and deleted frame ranges used to fill tracks."""

from pyspark.sql import DataFrame, SparkSession

from labelyard.operators.deleted_frames import find_deleted_runs
from labelyard.operators.jobs import jobs_with_segment
from labelyard.operators.live_frames import live_frames
from labelyard.sources import Source, open_source

# Entries in a deleted-frame list outside these bounds are ignored as invalid.
_VALID_FRAME_RANGE = (0, 999_999_999)


def frame_grid(spark: SparkSession, source: Source) -> DataFrame:
    """List each job's live frames, each with the previous live frame (null for the first).

    A frame is live if it is in the job's segment and not deleted, whether or not it has an image.
    """
    tables = open_source(spark, source)
    return live_frames(jobs_with_segment(tables), tables.uploads)


def deleted_frame_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each upload's list of deleted frames into ranges of consecutive frames.

    Order, duplicates, spaces and entries that aren't plain frame numbers are ignored. Each list is
    stored in a single row, so no shuffle is needed.
    """
    return find_deleted_runs(
        open_source(spark, source).uploads, *_VALID_FRAME_RANGE
    ).selectExpr(
        "data_id",
        "int(first_frame) AS first_frame",
        "int(last_frame) AS last_frame",
        "last_frame - first_frame + 1 AS n_frames",
    )
