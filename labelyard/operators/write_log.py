"""Point-in-time annotation tables, reconstructed from a snapshot and the subsequent write log.

An *overlay* holds the latest committed write for each row. It is much smaller than the tables, so
it is stored instead of them and merged on read.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from labelyard.functions import masks
from labelyard.operators.annotations import SHAPE, TRACK
from labelyard.operators.changes import is_delete
from labelyard.operators.deleted_frames import explode_deleted_frames
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.narrowing import LabelScope
from labelyard.operators.relations import prepare_skew_join_lookup, union_all
from labelyard.operators.sieve import Sieve
from labelyard.operators.words import (
    explode_frames,
    explode_large_range_bitmasks,
    with_word_index,
)
from labelyard.sources import Tables
from labelyard.sources.schemas import ID_NAMES, SCHEMAS
from labelyard.sources.tables import TransformedTables
from labelyard.storage.scratch import materialize

OVERLAY_KEYS = ["table_name", "row_id"]
OVERLAY_SCHEMA = "row_id bigint, " + ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in SCHEMAS["engine_writes"]
)

# For each table, the column that links a changed row to the shapes and tracks it fully invalidates.
_REFERENCE_COLUMNS = {
    "engine_label": "label_id",
    "engine_task": "task_id",
    "engine_segment": "segment_id",
    "engine_job": "job_id",
    "engine_labeledshape": "shape_id",
    "engine_labeledtrack": "track_id",
    "engine_trackedshape": "track_id",
}


def build_overlay_as_of(tables: Tables, as_of: Column) -> DataFrame:
    """Return the overlay of the transactions committed at or before `as_of`.

    Transactions are ordered by committed_at and txn_id, and writes within each by write_id.
    """
    commits = tables.read("write_commits").filter(col("committed_at") <= as_of)
    writes = tables.read("engine_writes")
    ids = [
        when(col("table_name") == table, col(name)) for table, name in ID_NAMES.items()
    ]
    latest_write = F.max(
        struct("committed_at", "txn_id", struct(*writes.columns).alias("write"))
    )
    return (
        writes.join(commits, "txn_id")
        .groupBy("table_name", coalesce(*ids).alias("row_id"))
        .agg(latest_write.alias("last"))
        .filter("row_id IS NOT NULL")
        .select("row_id", "last.write.*")
    )


def _apply_table_overlay(overlay: DataFrame, table: str, rows: DataFrame) -> DataFrame:
    table_writes = _get_table_writes(overlay, table)
    upserts = table_writes.filter(~is_delete()).select(rows.columns)
    if table != "engine_image":
        return rows.join(table_writes, "id", "left_anti").union(upserts)
    # Unlike annotations, images can't be pruned upstream, so prefilter to let most skip the shuffle.
    id_filter = Sieve.of(table_writes.select("id"))
    false_positives = id_filter.passing(rows, "id").join(
        table_writes, "id", "left_anti"
    )
    return union_all([id_filter.failing(rows, "id"), false_positives, upserts])


def apply_overlay(tables: Tables, overlay: DataFrame) -> Tables:
    """Return the tables with `overlay` applied. Inserts and updates are both full-row upserts."""
    return TransformedTables(
        tables,
        **{name: partial(_apply_table_overlay, overlay, name) for name in ID_NAMES},
    )


def _get_table_writes(overlay: DataFrame, table: str) -> DataFrame:
    return overlay.filter(col("table_name") == table).withColumn("id", col("row_id"))


def _get_previous_rows(
    tables: Tables, known: DataFrame, table: str, keys: DataFrame
) -> DataFrame:
    """Return a superset of the rows matching `keys` as of overlay `known`, without a shuffle."""
    rows = tables.read(table)
    rows = rows.union(_get_table_writes(known, table).select(rows.columns))
    return (
        Sieve.of(keys)
        .passing(rows, *keys.columns)
        .withColumnRenamed("id", ID_NAMES[table])
    )


def _get_toggled_frames(previous_tables: Tables, writes: DataFrame) -> DataFrame:
    """Return data_id and frame of the frames that were deleted or restored."""
    uploads = _get_table_writes(writes, "engine_data")
    versions = previous_tables.uploads.join(
        uploads, "data_id", "left_semi"
    ), uploads.filter(~is_delete())
    deleted_frames = union_all(
        explode_deleted_frames(df, trim=True).distinct() for df in versions
    )
    return (
        deleted_frames.groupBy("data_id", "frame")
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _get_tracks_with_toggled_keyframes(
    tables: Tables, known: DataFrame, toggled_frames: DataFrame
) -> DataFrame:
    """Return tracks with a keyframe on a deleted or restored frame, which affects later frames."""
    jobs = jobs_with_task(apply_overlay(tables, known)).join(
        toggled_frames, "data_id", "left_semi"
    )
    jobs = materialize(jobs.select("job_id", "data_id"), "flipped-jobs")
    tracks = _get_previous_rows(
        tables, known, "engine_labeledtrack", jobs.select("job_id")
    )
    return (
        _get_previous_rows(
            tables, known, "engine_trackedshape", tracks.select("track_id")
        )
        .join(tracks.join(jobs, "job_id"), "track_id")
        .join(toggled_frames, ["data_id", "frame"], "left_semi")
        .select(lit(TRACK).alias("kind"), col("track_id").alias("source_id"))
    )


def _get_linked_annotations(
    tables: Tables, known: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return kind and source_id of the shapes and tracks that `writes` fully invalidate."""
    get_previous = partial(_get_previous_rows, tables, known)

    def get_references(table: str, column: str) -> DataFrame:
        table_writes = _get_table_writes(writes, table)
        if table == "engine_job":
            # Labels depend only on a job's segment, and most job writes only update the stage.
            moved_jobs = table_writes.join(
                apply_overlay(tables, known).jobs, ["job_id", "segment_id"], "anti"
            )
            table_writes = moved_jobs.unionByName(table_writes.filter(is_delete()))
        ids = table_writes.select(column)
        if column != ID_NAMES[table]:
            ids = ids.union(
                get_previous(table, table_writes.select("id")).select(column)
            )
        return ids.toDF("id").withColumn("link", lit(column))

    references = union_all(
        get_references(table, column) for table, column in _REFERENCE_COLUMNS.items()
    )
    references = materialize(references.distinct(), "written-links")

    def get_changed_ids(column: str) -> DataFrame:
        return references.filter(col("link") == column).select(col("id").alias(column))

    def get_affected_ids(table: str, *parent_ids: DataFrame) -> DataFrame:
        child_ids = [
            get_previous(table, keys).select(ID_NAMES[table]) for keys in parent_ids
        ]
        return union_all([*child_ids, get_changed_ids(ID_NAMES[table])])

    jobs = get_affected_ids(
        "engine_job", get_affected_ids("engine_segment", get_changed_ids("task_id"))
    )
    return union_all(
        get_affected_ids(table, jobs, get_changed_ids("label_id"))
        .select(lit(kind), "*")
        .toDF("kind", "source_id")
        for kind, table in (
            (SHAPE, "engine_labeledshape"),
            (TRACK, "engine_labeledtrack"),
        )
    )


def _get_affected_frames(
    tables: Tables, known: DataFrame, writes: DataFrame, toggled_frames: DataFrame
) -> DataFrame:
    """Return job_id and frame wherever an image was written, or its frame deleted or restored."""
    image_writes = _get_table_writes(writes, "engine_image")
    previous_images = [
        _get_previous_rows(tables, known, "engine_image", keys)
        for keys in (image_writes.select("id"), toggled_frames)
    ]
    frames = union_all(
        df.select("data_id", "frame") for df in (image_writes, *previous_images)
    ).dropna()
    frame_masks = (
        with_word_index(frames)
        .groupBy("data_id", "word")
        .agg(masks.collect_mask("frame").alias("hit"))
    )
    frame_masks = materialize(frame_masks, "written-frames")

    bounds = F.min(masks.min_member("hit")).alias("low"), F.max(
        masks.max_member("hit")
    ).alias("high")
    frame_ranges = prepare_skew_join_lookup(
        frame_masks.groupBy("data_id").agg(*bounds), "data_id"
    )
    jobs = jobs_with_task(apply_overlay(tables, known)).join(frame_ranges, "data_id")
    overlap_bounds = "greatest(start_frame, low)", "least(stop_frame, high)"
    job_masks = explode_large_range_bitmasks(jobs, "job_id", *overlap_bounds)
    affected_frames = explode_frames(
        job_masks.join(frame_masks, ["data_id", "word"]), "frames & hit"
    )
    return affected_frames.select("job_id", "frame")


def get_affected_label_scope(
    tables: Tables, known: DataFrame, writes: DataFrame
) -> LabelScope:
    """Return a scope covering every row of the label table that `writes` can affect.

    `writes` are the overlay rows that are absent from the previous overlay, `known`. Both the old
    and new foreign keys of a written row are included. Beyond that, following the old foreign keys
    is sufficient, since any row whose foreign key changed is itself in `writes`.
    """
    toggled_frames = materialize(
        _get_toggled_frames(apply_overlay(tables, known), writes), "flipped-frames"
    )
    annotations = _get_linked_annotations(tables, known, writes).union(
        _get_tracks_with_toggled_keyframes(tables, known, toggled_frames)
    )
    annotations = materialize(annotations, "affected-items")
    frames = materialize(
        _get_affected_frames(tables, known, writes, toggled_frames), "affected-frames"
    )
    candidate_tracks = _get_previous_rows(
        tables, known, "engine_labeledtrack", frames.select("job_id")
    )
    invalidated_tracks = annotations.filter(col("kind") == TRACK).select("source_id")
    tracks = invalidated_tracks.union(candidate_tracks.select("track_id"))
    return LabelScope(
        *(Sieve.of(keys).stored() for keys in (annotations, frames, tracks))
    )
