"""Resolve and validate each job's frame range and image list for the legacy fill.

Both come from the segment whose id equals the job's id, which is not necessarily the segment
assigned to the job. The range is that segment's start_frame through stop_frame - start_frame,
inclusive. The image list comes from that segment's upload.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from labelyard.functions import masks
from labelyard.operators.deleted_frames import DeletedFrames, explode_deleted_frames
from labelyard.operators.images import with_list_position
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.operators.words import with_word_index
from labelyard.sources import Tables
from labelyard.storage.scratch import materialize

# Reasons a job can't be exported, in order of precedence.
NO_DATA, NULL_DELETED_FRAMES, NO_BOUNDS, SHORT_PATHS = FAULTS = (
    "no_data",  # the job's segment, task or upload is missing
    "null_deleted_frames",  # the upload's deleted frame list is null
    "no_bounds",  # the segment with the job's id is missing or not assigned to any job
    "short_paths",  # a filled row's position would fall outside the image list
)


def with_same_name_range(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Add range_start, range_stop and `list_id`, the upload that provides the image list.

    All three are null if the segment with the job's id is missing or not assigned to any job.
    """
    segment_ranges = tables.segments.join(
        tables.jobs, "segment_id", "left_semi"
    ).selectExpr(
        "segment_id AS job_id",
        "bigint(start_frame) AS range_start",
        "bigint(stop_frame) - start_frame AS range_stop",
        "task_id AS list_task",
    )
    task_uploads = tables.tasks.selectExpr("task_id AS list_task", "data_id AS list_id")
    return (
        jobs.join(segment_ranges, "job_id", "left")
        .join(task_uploads, "list_task", "left")
        .drop("list_task")
    )


def _filter_by_uploads(df: DataFrame, setups: DataFrame) -> DataFrame:
    upload_ids = setups.selectExpr(
        "explode(array(data_id, nullif(list_id, data_id))) AS data_id"
    )
    return df.join(upload_ids, "data_id", "left_semi")


@dataclass(frozen=True)
class LegacyJobs:
    """Job and upload metadata required by the legacy fill, restricted to the selected jobs.

    Attributes:
        setups: job_id, data_id, the frame range, list_id, whether frame 0 is deleted, an upper bound
            on the deleted frame count, and a `reason` for any error detectable without the tracks.
        upload_words: n_images and the `pictured` and `deleted` bitmasks per data_id and word.
    """

    tables: Tables
    setups: DataFrame
    upload_words: DataFrame

    @classmethod
    def of(cls, tables: Tables, jobs: DataFrame, *job_columns: str) -> "LegacyJobs":
        """Load metadata for `jobs` (job_id, data_id), including `job_columns` in `setups`."""
        uploads = tables.uploads.selectExpr(
            "data_id",
            "deleted_frames IS NOT NULL AS has_text",
            "octet_length(deleted_frames) AS max_deleted",
            "find_in_set('0', deleted_frames) > 0 AS zero_deleted",
        )
        setups = (
            with_same_name_range(jobs, tables)
            .join(uploads, "data_id", "left")
            .selectExpr(
                *(
                    "job_id",
                    "data_id",
                    *job_columns,
                    "range_start",
                    "range_stop",
                    "list_id",
                ),
                *("zero_deleted", "max_deleted"),
                f"CASE WHEN has_text IS NULL THEN '{NO_DATA}'"
                f" WHEN NOT has_text THEN '{NULL_DELETED_FRAMES}'"
                f" WHEN range_start IS NULL THEN '{NO_BOUNDS}' END AS reason",
            )
        )
        setups = materialize(setups, "setups")

        images = _filter_by_uploads(tables.images, setups)
        images = images.selectExpr("data_id", "frame", "true AS is_image")
        deleted_frames = explode_deleted_frames(
            _filter_by_uploads(tables.uploads, setups), trim=False
        )
        upload_masks = (
            with_word_index(images.union(deleted_frames.selectExpr("*", "false")))
            .groupBy("data_id", "word")
            .agg(
                count_if("is_image").alias("n_images"),
                masks.collect_mask("frame", "is_image").alias("pictured"),
                masks.collect_mask("frame", "NOT is_image").alias("deleted"),
            )
        )
        return cls(tables, setups, materialize(upload_masks, "upload-words"))

    @property
    def deleted(self) -> DeletedFrames:
        """The frames considered deleted under the legacy rules."""
        deletion_masks = self.upload_words.filter("deleted != 0")
        return DeletedFrames(deletion_masks.select("data_id", "word", "deleted"))

    def fillable(self) -> DataFrame:
        """Return the setups that passed initial validation, with list_size and seed_frame."""
        image_counts = self.upload_words.groupBy(col("data_id").alias("list_id")).agg(
            F.sum("n_images").alias("n_listed")
        )
        valid_setups = self.setups.filter("reason IS NULL")
        joined = valid_setups.join(
            prepare_skew_join_lookup(image_counts, "list_id"), "list_id", "left"
        )
        return self.deleted.flag(joined, "range_start").selectExpr(
            *self.setups.columns,
            "coalesce(n_listed, 0) AS list_size",
            "if(deleted, 0, range_start - 1) AS seed_frame",
        )

    def images(self) -> DataFrame:
        """Return the images in the jobs' data_id and list_id uploads, with their list positions."""
        return with_list_position(
            _filter_by_uploads(self.tables.images, self.setups), self.upload_words
        )
