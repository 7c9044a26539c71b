"""Per-job diagnostics for each step of the legacy fill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from labelyard.functions import masks
from labelyard.operators.images import join_images_by_mask
from labelyard.operators.jobs import all_jobs, jobs_with_segment
from labelyard.operators.legacy_fill import (
    CARRIED,
    DRAWN,
    SEEDED,
    STRAY,
    LegacyFill,
    find_job_errors,
    prepare_keyframes,
)
from labelyard.operators.legacy_jobs import LegacyJobs
from labelyard.operators.words import explode_large_range_bitmasks
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize


def _n_frames(first: Column, last: Column) -> Column:
    return greatest(last.cast("bigint") - first + 1, lit(0))


def segment_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each job's segment with the frame range over which legacy exports fill its tracks.

    n_skipped counts segment frames outside the range, and n_excess counts range frames outside the
    segment. A quarantined job has a `reason` and a null range, and all of its frames count as
    skipped.
    """
    tables = open_source(spark, source)
    jobs = LegacyJobs.of(tables, jobs_with_segment(tables), "start_frame", "stop_frame")
    start = col("start_frame")
    stop = col("stop_frame")
    is_valid = isnull("reason")
    range_start, range_stop = (
        when(is_valid, col(name)) for name in ("range_start", "range_stop")
    )
    n_overlap = when(
        is_valid, _n_frames(greatest(start, range_start), least(stop, range_stop))
    )
    return (
        jobs.setups.drop("reason")
        .join(find_job_errors(jobs), "job_id", "left")
        .select(
            *(
                "job_id",
                start,
                stop,
                range_start.alias("range_start"),
                range_stop.alias("range_stop"),
            ),
            (_n_frames(start, stop) - zeroifnull(n_overlap)).alias("n_skipped"),
            (_n_frames(range_start, range_stop) - zeroifnull(n_overlap)).alias(
                "n_excess"
            ),
            "reason",
        )
    )


def image_paths(spark: SparkSession, source: Source) -> DataFrame:
    """List the image the legacy fill assigns to forward-filled labels on each frame in job range.

    Images are looked up by list index, `pos`. is_own_image is false where the result isn't the
    job's image for that frame, so forward-filled labels get the wrong image. Frame 0, deleted
    frames and quarantined jobs are never forward-filled, so they are omitted.
    """
    tables = open_source(spark, source)
    jobs = LegacyJobs.of(tables, all_jobs(tables))
    valid_jobs = jobs.fillable().join(find_job_errors(jobs), "job_id", "left_anti")
    index_bounds = "greatest(range_start, 1)", "least(range_stop, list_size - 1)"
    frame_masks = jobs.deleted.beside(
        explode_large_range_bitmasks(valid_jobs, "job_id", *index_bounds)
    ).select(
        *("job_id", "word", expr("data_id AS own_upload"), expr("list_id AS data_id")),
        masks.subtract_mask("frames", "deleted").alias("frames"),
    )
    indexed_images = jobs.images().withColumns(
        {"own_frame": col("frame"), "frame": col("pos")}
    )
    is_own_image = col("data_id").eqNullSafe(col("own_upload")) & (
        col("pos") == col("own_frame")
    )
    return join_images_by_mask(frame_masks, indexed_images).select(
        "job_id", "pos", "image_id", "path", is_own_image.alias("is_own_image")
    )


def keyframe_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each keyframe's role in the legacy fill, to explain why a track continues or ends.

    Keyframes excluded from the fill get the first matching role of `no_track`, `no_job`,
    `quarantined`, `no_label` or `no_image`. The rest are `drawn`, `closing`, `ignored` (null flag)
    or `stray` (on a frame the fill skips). For these, is_seed marks the frame that seeds the job's
    range, and next_frame is the track's next drawn or closing frame.
    """
    tables = open_source(spark, source)
    outside = col("outside")
    jobs = LegacyJobs.of(tables, all_jobs(tables))
    job_errors = materialize(find_job_errors(jobs), "faults")
    role = when(~col("is_active"), STRAY).when(outside, "closing").when(~outside, DRAWN)
    fill_roles = prepare_keyframes(
        jobs, jobs.fillable().join(job_errors, "job_id", "left_anti")
    ).select(
        "keyframe_id",
        role.otherwise("ignored").alias("role"),
        (col("frame") == col("seed_frame")).alias("is_seed"),
        col("next_key").cast("int").alias("next_frame"),
    )
    exclusion_reason = (
        when(isnull("job_id"), "no_track")
        .when(isnull("has_job"), "no_job")
        .when(isnotnull("reason"), "quarantined")
        .when(isnull("has_label"), "no_label")
        .otherwise("no_image")
    )
    tracks = (
        tables.tracks.join(
            tables.jobs.selectExpr("job_id", "true AS has_job"), "job_id", "left"
        )
        .join(job_errors, "job_id", "left")
        .join(
            tables.labels.selectExpr("label_id", "true AS has_label"),
            "label_id",
            "left",
        )
    )
    keyframes = tables.keyframes.join(tracks, "track_id", "left")
    return keyframes.join(fill_roles, "keyframe_id", "left").select(
        *("job_id", "track_id", "keyframe_id", "frame"),
        coalesce("role", exclusion_reason).alias("role"),
        coalesce("is_seed", lit(False)).alias("is_seed"),
        "next_frame",
    )


def track_row_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Count each job's `track_fill` rows by origin, to show how much of an export is generated.

    Drawn and carried (forward-filled) rows are the intended output. Stray rows are keyframes on
    frames the fill skips, and seeded rows are copies of such keyframes. n_outside counts rows that
    are exported even though their keyframe marks the object as outside the image.
    """
    tables = open_source(spark, source)
    origin_counts = [
        count_if(col("origin") == origin).alias(f"n_{origin}")
        for origin in (DRAWN, CARRIED, STRAY, SEEDED)
    ]
    track_rows = LegacyFill.of(tables, all_jobs(tables)).track_rows()
    return track_rows.groupBy("job_id").agg(
        *origin_counts, count_if("outside").alias("n_outside")
    )
