"""Streaming jobs that incrementally update labels as shapes and keyframes are saved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit

from labelyard import defaults
from labelyard.operators.corrected_fill import CorrectedFill
from labelyard.operators.images import on_images
from labelyard.operators.jobs import jobs_with_segment, project_jobs
from labelyard.operators.relations import empty_table
from labelyard.sources import FolderTables, Source
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.warehouse import Destination
from labelyard.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_SHAPE_LABELS_SCHEMA = "shape_id bigint, image_id bigint, job_id bigint, file_name string, class string, points string"
_KEYFRAMES_SCHEMA = "track_id bigint, frame int, outside boolean, points string"
_FILLED_SCHEMA = (
    "job_id bigint, track_id bigint, frame int, points string, key_frame int"
)


def stream_shape_export(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append static shape labels to the warehouse incrementally instead of in a daily batch.

    Each micro-batch is joined to the current snapshot of the other tables, as in `shape_labels`.
    Only images from the batch's uploads are shuffled. Returns all labels written so far.
    """
    job = StreamJob(spark, "shape_export", source, warehouse, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = FolderTables(spark, job.tables.folder)
        selected_jobs = project_jobs(tables, project_ids).select("job_id", "data_id")
        shapes = job.keep("new_shapes", batch_df.join(selected_jobs, "job_id"))
        images = tables.images.join(shapes.select("data_id"), "data_id", "left_semi")
        labels = on_images(shapes, images).join(tables.labels, "label_id")
        job.append(
            "labels",
            batch_id,
            labels.select(
                col("id").alias("shape_id"),
                "image_id",
                "job_id",
                col("path").alias("file_name"),
                col("name").alias("class"),
                "points",
            ),
        )

    job.run(job.stream("engine_labeledshape").writeStream.foreachBatch(process_batch))
    return job.appended("labels", _SHAPE_LABELS_SCHEMA)


def _filter_adjacent_spans(spans: DataFrame, keyframes: DataFrame) -> DataFrame:
    """Return the `spans` that start at one of `keyframes` or end just before one."""
    boundary_frames = expr("explode(array(bigint(first_frame), last_frame + 1L))")
    adjacent_spans = spans.withColumn("frame", boundary_frames).join(
        keyframes, ["track_id", "frame"], "left_semi"
    )
    return adjacent_spans.drop("frame").distinct()


class _TrackFillState:
    """Persistent state for `stream_track_fill`.

    Intervals are always computed from all `received` keyframes of their track, so replaying a step
    after a restart is idempotent.
    """

    def __init__(self, job: StreamJob):
        self.job = job
        self.received = job.table("keyframes", _KEYFRAMES_SCHEMA, sorted_by="track_id")
        self.filled = job.table("filled", _FILLED_SCHEMA, ["track_id", "key_frame"])
        self.waiting = job.table("waiting_tracks", "track_id bigint")

    @releasing_scratch()
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of keyframes and recompute the affected intervals."""
        new_keyframes = materialize(batch_df.select(*self.received.columns), "arrived")
        self.received.write_delta(batch_id, new_keyframes)
        self.refill(new_keyframes, is_first=batch_id == 0)

    @releasing_scratch()
    def refill(self, new_keyframes: DataFrame, is_first: bool = False) -> None:
        """Fill intervals next to `new_keyframes` and backfill pending tracks that now resolve."""
        tables = FolderTables(self.job.store.spark, self.job.tables.folder)
        track_metadata = tables.tracks.join(jobs_with_segment(tables), "job_id")
        pending_tracks = self.waiting.read().withColumn("waited", lit(True))
        tracks = pending_tracks.union(new_keyframes.select("track_id", lit(False)))
        tracks = tracks.groupBy("track_id").agg(bool_or("waited").alias("waited"))
        tracks = materialize(
            tracks.join(track_metadata, "track_id", "left"), "touched-tracks"
        )
        resolved_tracks = tracks.filter("job_id IS NOT NULL")
        if is_first or not resolved_tracks.isEmpty():
            corrected_fill = CorrectedFill.of(
                tables, resolved_tracks.dropDuplicates(["job_id"])
            )
            keyframes = (
                new_keyframes
                if is_first
                else self.received.read_matching(resolved_tracks)
            )
            spans = materialize(corrected_fill.track_spans(keyframes), "spans")
            if not is_first:
                backfill_spans = spans.join(
                    resolved_tracks.filter("waited"), "track_id", "left_semi"
                )
                spans = (
                    _filter_adjacent_spans(spans, new_keyframes)
                    .unionByName(backfill_spans)
                    .distinct()
                )
            intervals = spans.withColumnRenamed("first_frame", "key_frame")
            self.filled.write_delta(
                self.filled.next_version(), corrected_fill.fill(spans), intervals
            )
        self.waiting.write_full(
            self.waiting.next_version(), tracks.filter("job_id IS NULL")
        )
        self.job.show(self.filled)


def stream_track_fill(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain `track_fill_intended`, handling late and out-of-order keyframes.

    A new keyframe affects at most two intervals of its track: the one it starts and the one it
    truncates. Only those are recomputed, and only the affected tracks' keyframes are read.
    Keyframes with a missing track, job or segment are backfilled by the first micro-batch or
    restart after it becomes available. Returns the stored table.
    """
    job = StreamJob(spark, "track_fill", source, warehouse, pace)
    state = _TrackFillState(job)
    if not state.waiting.read().isEmpty():
        state.refill(empty_table(spark, _KEYFRAMES_SCHEMA))
    job.run(job.stream("engine_trackedshape").writeStream.foreachBatch(state.absorb))
    return state.filled.read()
