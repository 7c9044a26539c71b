"""Legacy track forward fill, preserving the quirks that CSV export consumers expect.

A keyframe is forward-filled until the track's next keyframe. The legacy rules differ from those in
`labelyard.operators.corrected_fill` as follows.

* The frame range comes from `labelyard.operators.legacy_jobs`. Non-deleted frames in that range are
  *active*; spaces in the deleted frame list are not trimmed.
* A keyframe on a frame without an image is ignored.
* A keyframe on an inactive frame is exported unchanged, even if it is marked `outside`, and neither
  starts nor ends a fill interval.
* All keyframes on the frame just before the range, or on frame 0 if the range's first frame is
  deleted, are *seeds*: they are forward-filled regardless of their `outside` flag.
* The fill never reaches or crosses an active frame 0, and rows on that frame are not deduplicated.
* A filled row looks up its path by using its frame number as a *position* in the image list.

Jobs for which these rules are undefined are invalid and produce no rows.

No step iterates over frames. Keyframes are classified using frame bitmasks, and fill intervals are
only expanded into rows in the single join with the images.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, when

from labelyard.concurrency import run_concurrently
from labelyard.functions import masks
from labelyard.operators.annotations import SHAPE, TRACK
from labelyard.operators.images import join_images_by_mask
from labelyard.operators.keyed_words import (
    restrict_keyframe_masks,
    first_keyed_frame,
    build_keyframe_masks,
    next_keyed_frame,
)
from labelyard.operators.legacy_jobs import SHORT_PATHS, LegacyJobs
from labelyard.operators.narrowing import prune_to_jobs
from labelyard.operators.words import (
    with_frame_bitmask,
    explode_range_bitmasks,
    with_word_index,
)
from labelyard.sources import Tables
from labelyard.storage.scratch import materialize

# Values of an exported row's `origin` column.
STATIC, DRAWN, STRAY, CARRIED, SEEDED = (
    "static",  # a static shape
    "drawn",  # a visible keyframe on an active frame
    "stray",  # any keyframe on an inactive frame
    "carried",  # forward-filled from a drawn keyframe
    "seeded",  # forward-filled from a seed keyframe
)
_IS_REPETITION = f"origin IN ('{CARRIED}', '{SEEDED}')"

TRACK_COLUMNS = ("job_id", "path", "name", "track_id", "points", "outside", "frame")


def prepare_keyframes(jobs: LegacyJobs, fillable_jobs: DataFrame) -> DataFrame:
    """Return the keyframes that have a label and an image, for a subset of `jobs.fillable()`.

    Each row includes its job's setup columns and `is_active`. Among the active frames where the
    track has a keyframe with a non-null `outside` flag, `next_key` is the first after the current
    keyframe and `track_first_key` is the earliest overall.
    """
    tables = jobs.tables
    tracks = tables.tracks.join(fillable_jobs, "job_id")
    keyframe_masks = (
        build_keyframe_masks(tables.keyframes)
        .join(tracks.join(tables.labels, "label_id", "left_semi"), "track_id")
        .join(jobs.upload_words, ["data_id", "word"])
        .withColumn("in_range", masks.range_mask("range_start", "range_stop"))
        .withColumn("active", masks.subtract_mask("in_range", "deleted"))
    )
    keyframe_masks = restrict_keyframe_masks(keyframe_masks, "active & pictured")
    return (
        with_word_index(tables.keyframes)
        .join(
            keyframe_masks.withColumn("track_first_key", first_keyed_frame()),
            ["track_id", "word"],
        )
        .filter(masks.contains("pictured", "frame"))
        .withColumn("is_active", masks.contains("active", "frame"))
        .withColumn("next_key", next_keyed_frame("frame"))
    )


def _keyframe_intervals() -> Column:
    """Build up to three (origin, first_frame, last_frame) intervals for each keyframe."""

    def build_interval(origin: str, start: str, end: str) -> Column:
        return expr(
            f"struct('{origin}' AS origin, {start} AS first_frame, {end} AS last_frame)"
        )

    def build_fill_interval(origin: str, start: str, next_key: str) -> Column:
        frame_zero_bound = f"if({start} <= 0 AND NOT zero_deleted, -1, NULL)"
        # Cap the interval: over max_deleted out-of-bounds frames already prove the job invalid.
        first_out_of_bounds = (
            f"if({start} + max_deleted < 0, {start}, greatest({start}, list_size))"
        )
        upper_bounds = [
            f"{next_key} - 1",
            "range_stop",
            frame_zero_bound,
            f"{first_out_of_bounds} + max_deleted",
        ]
        return build_interval(origin, start, f"least({', '.join(upper_bounds)})")

    frame_expr = "bigint(frame)"
    is_active = col("is_active")
    is_visible = is_active & ~col("outside")
    return array(
        when(is_visible, build_interval(DRAWN, frame_expr, frame_expr)).when(
            ~is_active, build_interval(STRAY, frame_expr, frame_expr)
        ),
        when(is_visible, build_fill_interval(CARRIED, f"{frame_expr} + 1", "next_key")),
        when(
            expr("frame = seed_frame"),
            build_fill_interval(SEEDED, "range_start", "track_first_key"),
        ),
    )


def _build_fill_masks(
    jobs: LegacyJobs, fillable_jobs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return track rows as `frames` bitmasks, with `extra_columns` from their keyframe or job.

    data_id identifies the upload used for path lookups. `is_short` flags filled rows with a
    position outside that upload's image list.
    """
    # Deduplicate identical keyframes, except where keyframe_id is retained to keep them distinct.
    keep_duplicates = f"origin = '{STRAY}' OR (origin = '{DRAWN}' AND first_frame = 0)"
    required_columns = (
        "job_id",
        "track_id",
        "word",
        "keyframe_id",
        "data_id",
        "list_id",
        "list_size",
    )
    intervals = (
        prepare_keyframes(jobs, fillable_jobs)
        .select(*required_columns, *extra_columns, inline(_keyframe_intervals()))
        .filter("first_frame <= last_frame")
        .withColumn("keyframe_id", expr(f"if({keep_duplicates}, keyframe_id, NULL)"))
        .distinct()
    )
    interval_masks = jobs.deleted.beside(explode_range_bitmasks(intervals)).withColumns(
        {
            "frames": masks.subtract_mask(
                "frames", f"if({_IS_REPETITION}, deleted, NULL)"
            ),
            "listed": masks.range_mask("0", "list_size - 1"),
        }
    )
    return interval_masks.selectExpr(
        *("job_id", "track_id", "origin", "word", "frames", *extra_columns),
        f"if({_IS_REPETITION}, list_id, data_id) AS data_id",
        f"{_IS_REPETITION} AND (frames & ~listed) != 0 AS is_short",
    )


def _detect_job_errors(setups: DataFrame, fill_masks: DataFrame) -> DataFrame:
    """Return job_id and reason for each invalid job."""
    short_path_errors = (
        fill_masks.filter("is_short").select("job_id", lit(SHORT_PATHS)).distinct()
    )
    return (
        setups.select("job_id", "reason")
        .filter("reason IS NOT NULL")
        .union(short_path_errors)
    )


def find_job_errors(jobs: LegacyJobs) -> DataFrame:
    """Return job_id and reason for each invalid job in `jobs`, without reading points or paths."""
    out_of_bounds_jobs = jobs.fillable().filter(
        "range_start < 0 OR range_stop >= list_size"
    )
    out_of_bounds_jobs = materialize(out_of_bounds_jobs, "long-ranges")
    pruned_jobs = replace(jobs, tables=prune_to_jobs(jobs.tables, out_of_bounds_jobs))
    return _detect_job_errors(
        jobs.setups, _build_fill_masks(pruned_jobs, out_of_bounds_jobs)
    )


@dataclass(frozen=True)
class LegacyFill:
    """Job validation and fill results used to generate the labels for one export.

    Attributes:
        faults: job_id and reason for the invalid jobs, which produce no rows.
    """

    faults: DataFrame
    _jobs: LegacyJobs
    _job_columns: tuple[str, ...]
    _filled: DataFrame
    _numbered_images: DataFrame

    @classmethod
    def of(cls, tables: Tables, jobs: DataFrame, *job_columns: str) -> "LegacyFill":
        """Validate `jobs` (job_id, data_id), passing `job_columns` on to `verdicts` and `labels`."""
        legacy_jobs = LegacyJobs.of(tables, jobs, *job_columns)
        payload_columns = ("label_id", "points", "outside", *job_columns)
        fill_masks, images = run_concurrently(
            tables.spark,
            lambda: materialize(
                _build_fill_masks(
                    legacy_jobs, legacy_jobs.fillable(), *payload_columns
                ),
                "filled",
            ),
            lambda: materialize(
                legacy_jobs.images().drop("image_id"), "numbered-images"
            ),
        )
        job_errors = materialize(
            _detect_job_errors(legacy_jobs.setups, fill_masks), "faults"
        )
        return cls(job_errors, legacy_jobs, job_columns, fill_masks, images)

    def verdicts(self) -> DataFrame:
        """Return job_id and reason for every checked job. The reason is null for valid jobs."""
        jobs = self._jobs.setups.select("job_id", *self._job_columns)
        return jobs.join(self.faults, "job_id", "left")

    def track_rows(self) -> DataFrame:
        """Return the forward-filled track rows with `TRACK_COLUMNS` and `origin`."""
        return self._resolved(self._sound(self._filled)).select(
            *TRACK_COLUMNS, "origin"
        )

    def labels(self) -> DataFrame:
        """Return job_id, kind, frame, file_name, class and points for all shapes and track rows.

        Static shapes are exported on any frame, including deleted frames.
        """
        shapes = with_frame_bitmask(self._jobs.tables.shapes).join(
            self._sound(self._jobs.setups), "job_id"
        )
        label_masks = self._sound(self._filled).drop("track_id", "outside", "is_short")
        label_masks = label_masks.union(
            shapes.withColumn("origin", lit(STATIC)).select(label_masks.columns)
        )
        return self._resolved(label_masks).selectExpr(
            "job_id",
            f"if(origin = '{STATIC}', '{SHAPE}', '{TRACK}') AS kind",
            "frame",
            "path AS file_name",
            "name AS class",
            "points",
            *self._job_columns,
        )

    def _sound(self, df: DataFrame) -> DataFrame:
        return df.join(self.faults, "job_id", "left_anti")

    def _images(self) -> DataFrame:
        """Return the images in the jobs' uploads, keyed by both own_frame and `pos`."""
        return self._numbered_images.selectExpr(
            *("data_id", "path", "pos", "is_copy", "frame AS own_frame"),
            "explode(array(frame, nullif(pos, frame))) AS frame",
        )

    def _resolved(self, label_masks: DataFrame) -> DataFrame:
        """Join `label_masks` to the class `name` and to the image paths for each frame."""
        label_masks = label_masks.join(self._jobs.tables.labels, "label_id")
        matches_frame = f"frame = if({_IS_REPETITION}, pos, own_frame)"
        is_duplicate = f"is_copy AND origin = '{DRAWN}' AND frame != 0"
        joined = join_images_by_mask(
            label_masks, self._images(), expr(matches_frame), ~expr(is_duplicate)
        )
        return joined.withColumn("frame", col("frame").cast("int"))
