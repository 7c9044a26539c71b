"""Forward-fill tracks from their keyframes to the frames in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit

from labelyard.operators.annotations import TRACK
from labelyard.operators.corrected_fill import CorrectedFill, label_table
from labelyard.operators.jobs import all_jobs
from labelyard.operators.legacy_fill import TRACK_COLUMNS, LegacyFill
from labelyard.sources import Source, open_source


def track_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Fill the tracks of all jobs exactly as the legacy exports do, quirks included.

    The rules are described in `labelyard.operators.legacy_fill`. Jobs with errors produce no rows.
    """
    tables = open_source(spark, source)
    return LegacyFill.of(tables, all_jobs(tables)).track_rows().select(*TRACK_COLUMNS)


def track_fill_intended(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each track's latest keyframe to every live frame where the track is visible.

    The rules are described in `labelyard.operators.corrected_fill`. key_frame is the frame on which
    the outline was drawn. A track that is never closed extends to the end of its segment.
    """
    tables = open_source(spark, source)
    corrected = CorrectedFill.of(tables)
    return corrected.fill(corrected.track_spans(tables.keyframes))


def keyframe_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frame range each keyframe applies to: a compact form of `track_fill_intended`.

    A track's intervals, including hidden ones, have no overlaps or gaps. n_frames counts only
    live frames.
    """
    intervals = CorrectedFill.of(open_source(spark, source)).intervals()
    return intervals.drop("last_live", "next_visible")


def track_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each track's visible frame range, frame counts and number of appearances.

    n_drawn counts the visible frames that have their own keyframe. Deleted frames don't end an
    appearance. A track that is never visible has null frame bounds and counts of 0.
    """
    tables = open_source(spark, source)
    visibility_stats = (
        CorrectedFill.of(tables)
        .intervals()
        .filter("visible")
        .groupBy("track_id")
        .agg(
            F.min("first_frame").alias("first_frame"),
            F.max("last_live").alias("last_frame"),
            F.sum("n_frames").alias("n_visible"),
            count("*").alias("n_drawn"),
            count_if(~col("next_visible").eqNullSafe(True)).alias("n_appearances"),
        )
    )
    summary = tables.tracks.join(visibility_stats, "track_id", "left")
    return summary.fillna(0, ["n_visible", "n_drawn", "n_appearances"])


def unclosed_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Find unclosed tracks, whose last outline is forward-filled to the end of the segment.

    n_carried counts the live frames filled this way. close_ignored is true if the track does have
    a closing keyframe, but on a frame that is deleted or beyond the segment.
    """
    tables = open_source(spark, source)
    closing_frames = (
        tables.keyframes.filter("outside")
        .groupBy("track_id")
        .agg(F.max("frame").alias("closed_at"))
    )
    is_closed_later = coalesce(col("closed_at") > col("first_frame"), lit(False))
    return (
        CorrectedFill.of(tables)
        .intervals(last_only=True)
        .filter("visible AND n_frames > 1")
        .join(closing_frames, "track_id", "left")
        .select(
            "track_id",
            "job_id",
            col("first_frame").alias("last_key_frame"),
            (col("n_frames") - 1).alias("n_carried"),
            is_closed_later.alias("close_ignored"),
        )
    )


def fill_mode_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Count the differences between legacy and corrected track labels per job.

    Labels are compared by track, frame, path and outline, counting duplicates. The result shows
    which jobs would change if the exports switched to the corrected fill.
    """
    tables = open_source(spark, source)
    key_cols = ["job_id", "track_id", "frame", "path", "points"]
    legacy = LegacyFill.of(tables, all_jobs(tables)).track_rows()
    corrected = (
        label_table(tables)
        .filter(col("kind") == TRACK)
        .withColumnsRenamed({"source_id": "track_id", "file_name": "path"})
    )
    n_matched = least("n_legacy", "n_corrected")
    return (
        legacy.select(*key_cols, lit(True).alias("is_legacy"))
        .union(corrected.select(*key_cols, lit(False)))
        .groupBy(*key_cols)
        .agg(
            count_if("is_legacy").alias("n_legacy"),
            count_if(~col("is_legacy")).alias("n_corrected"),
        )
        .groupBy("job_id")
        .agg(
            F.sum(n_matched).alias("n_both"),
            F.sum(col("n_legacy") - n_matched).alias("n_only_existing"),
            F.sum(col("n_corrected") - n_matched).alias("n_only_corrected"),
        )
    )
