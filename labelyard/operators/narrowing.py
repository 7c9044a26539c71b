"""Prune the source tables to the rows needed by selected jobs, ahead of any large shuffle.

Pruning retains all rows for the selected jobs, so results are unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit

from labelyard.operators.annotations import SHAPE
from labelyard.operators.jobs import all_jobs
from labelyard.operators.legacy_jobs import with_same_name_range
from labelyard.operators.sieve import Sieve
from labelyard.sources import Tables
from labelyard.sources.tables import TransformedTables

# Maximum number of track ids to broadcast (about 50 MB as a hash table).
_MAX_BROADCAST_TRACKS = 1_000_000


def prune_to_jobs(tables: Tables, jobs: DataFrame) -> Tables:
    """Prefilter keyframes to those in `jobs`, joining on track_id since they have no job_id.

    If the track ids are few enough to broadcast, keyframes are filtered as they are scanned.
    """
    track_ids = tables.tracks.join(jobs, "job_id", "left_semi").select("track_id")
    if track_ids.count() <= _MAX_BROADCAST_TRACKS:
        track_ids = broadcast(track_ids)
    return TransformedTables(
        tables,
        engine_trackedshape=lambda rows: rows.join(track_ids, "track_id", "left_semi"),
    )


@dataclass(frozen=True)
class LabelScope:
    """A subset of the label table: all labels for selected items or on selected job frames.

    Attributes:
        items: Bloom filter on (kind, source_id) of the fully included shapes and tracks.
        frames: Bloom filter on (job_id, frame) of the fully included frames.
        tracks: Bloom filter containing at least the ids of all tracks that match `items` or can
            appear on `frames`.
    """

    items: Sieve
    frames: Sieve
    tracks: Sieve

    def labels(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to this scope by kind, source_id, job_id and frame."""
        flagged = self.tracks.flag(
            self._touched(rows, "kind", "source_id"), "_track", "source_id"
        )
        return flagged.filter((col("kind") == SHAPE) | col("_track")).drop("_track")

    def around(self, tables: Tables) -> Tables:
        """Prune `tables` to the shapes and complete tracks that produce the labels in scope."""
        return TransformedTables(
            tables,
            engine_labeledshape=lambda rows: self._touched(rows, lit(SHAPE), "id"),
            engine_labeledtrack=lambda rows: self.tracks.passing(rows, "id"),
            engine_trackedshape=lambda rows: self.tracks.passing(rows, "track_id"),
        )

    def _touched(self, rows: DataFrame, *item: Column | str) -> DataFrame:
        rows = self.frames.flag(
            self.items.flag(rows, "_item", *item), "_frame", "job_id", "frame"
        )
        return rows.filter("_item OR _frame").drop("_item", "_frame")


def prune_to_job(tables: Tables, job_id: int | None) -> Tables:
    """Prune the large tables to one job, using predicate pushdown to the files or the database."""
    is_selected_job = col("job_id") == lit(job_id)
    job = with_same_name_range(all_jobs(tables).filter(is_selected_job), tables)
    upload_ids, min_track_id, max_track_id = (
        job.selectExpr("explode(array(data_id, list_id)) AS data_id")
        .unionByName(tables.tracks.filter(is_selected_job), allowMissingColumns=True)
        .agg(collect_set("data_id"), F.min("track_id"), F.max("track_id"))
        .first()
    )
    in_track_range = col("track_id").between(lit(min_track_id), lit(max_track_id))
    return TransformedTables(
        tables,
        engine_data=lambda rows: rows.filter(col("id").isin(upload_ids)),
        engine_image=lambda rows: rows.filter(col("data_id").isin(upload_ids)),
        engine_labeledshape=lambda rows: rows.filter(is_selected_job),
        engine_labeledtrack=lambda rows: rows.filter(is_selected_job),
        engine_trackedshape=lambda rows: rows.filter(in_track_range),
    )
