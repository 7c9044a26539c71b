"""Forward-fill tracks over each job's whole segment and build the label table from the result.

A keyframe is *valid* if it is on a live frame (within the segment and not deleted) and its
`outside` flag is not null. Each frame with valid keyframes starts an interval that lasts until the
track's next such frame or the end of the segment. The interval is filled with the distinct outlines
of those keyframes that have `outside` set to false.

Intervals are computed from frame bitmasks. Outlines are large, so they are joined afterwards and
exploded per frame as late as possible. No step enumerates a segment's frames, so the cost scales
with the annotations and each job's images rather than with segment length.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count_if, expr, lit

from labelyard.functions import masks
from labelyard.operators.annotations import SHAPE, TRACK
from labelyard.operators.deleted_frames import DeletedFrames
from labelyard.operators.images import join_images_by_mask, count_images
from labelyard.operators.jobs import jobs_with_segment
from labelyard.operators.keyed_words import (
    restrict_keyframe_masks,
    next_non_null,
    build_keyframe_masks,
    next_keyed_frame,
)
from labelyard.operators.live_frames import with_live_extent
from labelyard.operators.relations import prepare_skew_join_lookup, union_all
from labelyard.operators.sieve import Sieve
from labelyard.operators.words import (
    with_frame_bitmask,
    explode_frames,
    explode_large_range_bitmasks,
    with_word_index,
)
from labelyard.session import at_least_partitions
from labelyard.sources import Tables
from labelyard.storage.scratch import materialize

LABEL_TABLE_SCHEMA = (
    "project_id bigint, job_id bigint, kind string, source_id bigint, image_id bigint, "
    "frame int, file_name string, class string, points string"
)

# The labels produced from this many source rows take about 300 MB in a task's sort.
_SOURCE_ROWS_PER_TASK = 1_000_000


def scale_partitions_for(tables: Tables) -> AbstractContextManager:
    """Return a context manager that scales the partition count with source size to avoid spills."""
    source_dfs = (
        df.select(lit(0)) for df in (tables.shapes, tables.keyframes, tables.images)
    )
    return at_least_partitions(
        tables.spark, union_all(source_dfs).count() // _SOURCE_ROWS_PER_TASK
    )


def _frame_interval() -> list[Column]:
    last_frame = coalesce(next_keyed_frame("frame") - 1, "stop_frame").cast("int")
    return [col("frame").alias("first_frame"), last_frame.alias("last_frame")]


@dataclass(frozen=True)
class CorrectedFill:
    """Computes tracks and labels for a set of jobs using the corrected fill rules.

    Attributes:
        jobs: job_id, start_frame, stop_frame, project_id, data_id and the `job_columns`.
        uploads: the jobs' uploads, or a superset of them.
        images: the images of those uploads, or a superset of them.
    """

    tables: Tables
    jobs: DataFrame
    uploads: DataFrame
    images: DataFrame
    job_columns: tuple[str, ...]

    @classmethod
    def of(
        cls, tables: Tables, jobs: DataFrame | None = None, *job_columns: str
    ) -> "CorrectedFill":
        """Create a fill for `jobs` (default: all with a segment). Labels include `job_columns`."""
        columns = (
            "job_id",
            "start_frame",
            "stop_frame",
            "project_id",
            "data_id",
            *job_columns,
        )
        if jobs is None:
            jobs = jobs_with_segment(tables).select(*columns)
            return cls(tables, jobs, tables.uploads, tables.images, job_columns)
        jobs = materialize(jobs.select(*columns), "jobs")
        uploads = tables.uploads.join(jobs, "data_id", "left_semi")
        images = Sieve.of(jobs.select("data_id")).passing(tables.images, "data_id")
        return cls(tables, jobs, uploads, images, job_columns)

    def undeleted(self, masks_df: DataFrame) -> DataFrame:
        """Clear each upload's deleted frames from the `frames` bitmask and drop empty masks."""
        joined = DeletedFrames.of(self.uploads).beside(masks_df)
        live_masks = joined.withColumn(
            "frames", masks.subtract_mask("frames", "deleted")
        )
        return live_masks.filter("frames != 0").drop("deleted")

    def live_in_track(self, masks_df: DataFrame) -> DataFrame:
        """Join the track and job columns and restrict the `frames` bitmask to live frames."""
        joined = masks_df.join(self.tables.tracks.join(self.jobs, "job_id"), "track_id")
        frames_in_segment = col("frames").bitwiseAND(
            masks.range_mask("start_frame", "stop_frame")
        )
        return self.undeleted(joined.withColumn("frames", frames_in_segment))

    def _track_words(self, keyframes: DataFrame) -> DataFrame:
        masks_df = build_keyframe_masks(keyframes).withColumn("frames", col("keyed"))
        return restrict_keyframe_masks(self.live_in_track(masks_df), "frames")

    def intervals(self, last_only: bool = False) -> DataFrame:
        """Return all track intervals, including hidden ones, or each track's last if `last_only`.

        The columns are job_id, track_id, first_frame, last_frame, visible, n_frames (the number of
        live frames), last_live (the last live frame) and next_visible (the `visible` value of the
        track's next interval, null for the last interval).
        """
        next_word_visible = next_non_null(masks.contains("shown", "first_key"))
        masks_df = self._track_words(self.tables.keyframes).withColumn(
            "later", next_word_visible
        )
        keyed_frames = explode_frames(masks_df, "keyed").withColumn(
            "next_key", masks.next_after("keyed", "frame")
        )
        ranges = keyed_frames.select(
            *("job_id", "track_id", "data_id", *_frame_interval()),
            masks.contains("shown", "frame").alias("visible"),
            coalesce(masks.contains("shown", "next_key"), "later").alias(
                "next_visible"
            ),
        )
        ranges = ranges.filter("next_visible IS NULL") if last_only else ranges
        live_extents = with_live_extent(materialize(ranges, "intervals"), self.uploads)
        return live_extents.drop("data_id", "first_live")

    def track_spans(self, keyframes: DataFrame) -> DataFrame:
        """Return each visible track outline with its first_frame, last_frame and job columns."""
        return (
            with_word_index(keyframes.filter(~col("outside")))
            .join(self._track_words(keyframes), ["track_id", "word"])
            .filter(masks.contains("keyed", "frame"))
            # Keep the join keys in the projection so that deduplication needs no extra shuffle.
            .select(
                *self.jobs.columns,
                "track_id",
                "word",
                "label_id",
                "points",
                *_frame_interval(),
            )
            .distinct()
            .drop("word")
        )

    def fill(self, spans: DataFrame) -> DataFrame:
        """Explode `track_spans` to one row per live frame and outline, with its key_frame."""
        filled = explode_frames(
            self.undeleted(explode_large_range_bitmasks(spans, "track_id"))
        )
        key_frame = col("first_frame").alias("key_frame")
        return filled.select("job_id", "track_id", "frame", "points", key_frame)

    def pictured_jobs(self) -> DataFrame:
        """Return jobs whose upload has images, adding its first_image and last_image frames."""
        extents = self.images.groupBy("data_id").agg(
            F.min("frame").alias("first_image"), F.max("frame").alias("last_image")
        )
        return self.jobs.join(prepare_skew_join_lookup(extents, "data_id"), "data_id")

    def _shape_words(self) -> DataFrame:
        shapes = self.tables.shapes.withColumnRenamed("shape_id", "source_id")
        return with_frame_bitmask(shapes).withColumn("kind", lit(SHAPE))

    def _span_words(self) -> DataFrame:
        spans = replace(self, jobs=self.pictured_jobs()).track_spans(
            self.tables.keyframes
        )
        clipped_bounds = (
            "greatest(first_frame, first_image)",
            "least(last_frame, last_image)",
        )
        masks_df = explode_large_range_bitmasks(spans, "track_id", *clipped_bounds)
        return masks_df.withColumnRenamed("track_id", "source_id").withColumn(
            "kind", lit(TRACK)
        )

    def _with_class(self, masks_df: DataFrame, *extra_columns: str) -> DataFrame:
        classes = self.tables.labels.withColumnRenamed("name", "class")
        return masks_df.join(classes, "label_id").select(
            "job_id",
            *extra_columns,
            "points",
            "word",
            "frames",
            "kind",
            "source_id",
            "class",
        )

    def shape_words(self) -> DataFrame:
        """Return the static shapes of all jobs as bitmasks, including those on non-live frames."""
        return self._with_class(self._shape_words())

    def span_words(self) -> DataFrame:
        """Return the track spans with the schema of `shape_words`, including deleted frames."""
        return self._with_class(self._span_words())

    def job_words(self) -> DataFrame:
        """Return a bitmask of live `frames` per job and word, clipped to the upload's image range.

        n_listed is the number of times the job appears with a non-empty frame range, normally one.
        """
        jobs = self.pictured_jobs()
        has_range = expr("start_frame <= stop_frame")
        job_counts = jobs.groupBy(*jobs.columns).agg(
            count_if(has_range).alias("n_listed")
        )
        clipped_bounds = (
            "greatest(start_frame, first_image)",
            "least(stop_frame, last_image)",
        )
        return self.undeleted(
            explode_large_range_bitmasks(job_counts, "job_id", *clipped_bounds)
        ).select(
            "job_id",
            "project_id",
            "data_id",
            *self.job_columns,
            "word",
            "frames",
            "n_listed",
        )

    def _drawn_words(self) -> DataFrame:
        """Return shape and track span bitmasks within their segments, including deleted frames."""
        extra_columns = ("project_id", "data_id", *self.job_columns)
        shapes = self._shape_words().join(self.jobs, "job_id")
        shapes = self._with_class(
            shapes.filter("frame BETWEEN start_frame AND stop_frame"), *extra_columns
        )
        return shapes.union(self._with_class(self._span_words(), *extra_columns))

    def _live_images(self) -> DataFrame:
        """Drop images on deleted frames, which avoids a join on the much wider label rows."""
        flagged = DeletedFrames.of(self.uploads).flag(self.images)
        return flagged.filter("NOT deleted").select(self.images.columns)

    def label_words(self) -> DataFrame:
        """Return the labels before the image join: one row per word, with a `frames` bitmask."""
        return self.undeleted(self._drawn_words())

    def counted_words(self) -> DataFrame:
        """Return `label_words`, split by the number of images per frame (`n_copies`).

        Frames without an image are dropped. `n_labels` is the number of rows that `labels` would
        produce, so reports can count labels without generating them.
        """
        return (
            self._drawn_words()
            .join(count_images(self._live_images()), ["data_id", "word"])
            .withColumn("frames", masks.intersect_masks("frames", "pictured"))
            .filter("frames != 0")
            .withColumn("n_labels", bit_count("frames") * col("n_copies"))
        )

    def on_images(
        self, label_masks: DataFrame, job_masks: DataFrame, *conditions: Column
    ) -> DataFrame:
        """Build `labels` rows by joining shapes and spans to images on the frames in `job_masks`.

        Images are joined to jobs first so that the much wider outline rows are shuffled only once.
        `conditions` are additional join predicates between an outline and a frame of its job.
        """
        job_images = (
            with_word_index(self.images)
            .join(job_masks, ["data_id", "word"])
            .filter(masks.contains("frames", "frame"))
            .drop("word", "frames")
        )
        # Duplicate job rows duplicate the job's shapes, while track outlines stay deduplicated.
        copies = expr(
            f"explode(array_repeat(0, if(kind = '{SHAPE}', int(n_listed), 1)))"
        )
        joined = join_images_by_mask(
            label_masks, job_images, *conditions, owner="job_id"
        )
        return joined.withColumn("_copy", copies).selectExpr(
            *("project_id", "job_id", "kind", "source_id", "image_id", "frame"),
            *("path AS file_name", "class", "points", *self.job_columns),
        )

    def labels(self, label_masks: DataFrame | None = None) -> DataFrame:
        """Return the static shapes and visible tracks for each image on a live frame.

        The output has the `LABEL_TABLE_SCHEMA` columns, where source_id is the shape or track ID,
        plus the `job_columns`. If given, `label_masks` is used in place of `label_words`.
        """
        if label_masks is not None:
            return join_images_by_mask(label_masks, self._live_images()).selectExpr(
                *("project_id", "job_id", "kind", "source_id", "image_id", "frame"),
                *("path AS file_name", "class", "points", *self.job_columns),
            )
        return self.on_images(
            self.shape_words().union(self.span_words()), self.job_words()
        )


def label_table(tables: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """Return the corrected labels for `jobs` (default: all jobs). See `CorrectedFill.labels`."""
    return CorrectedFill.of(tables, jobs).labels()
