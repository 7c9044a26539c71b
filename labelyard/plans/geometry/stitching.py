"""Stitch tracks of the same object across the overlapping segments of a task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labelyard.operators.box_matching import link_tracks
from labelyard.operators.components import connected_components
from labelyard.operators.outlines import filter_valid_points
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.sources import Source, open_source

_MATCH_KEYS = ["task_id", "label_id", "frame"]


def track_stitching(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a shared object id to tracks that follow the same object across a task's segments.

    Tracks of different jobs are linked if they have the same label and, on a shared frame, visible
    keyframes with an IoU of at least 0.5. `object_id` is the minimum track id in each connected
    component, and `n_tracks` is the component's size.
    """
    tables = open_source(spark, source)
    tracks = tables.tracks.join(
        tables.jobs.join(tables.segments, "segment_id"), "job_id"
    )
    visible = tables.keyframes.filter(~col("outside")).join(tracks, "track_id")
    # Most match keys occur in only one job and can be filtered out before parsing any points.
    shared_keys = (
        visible.groupBy(*_MATCH_KEYS)
        .agg((F.min("job_id") < F.max("job_id")).alias("contested"))
        .filter("contested")
    )
    candidates = filter_valid_points(
        visible.join(prepare_skew_join_lookup(shared_keys, "frame"), _MATCH_KEYS)
    )
    components = connected_components(
        tracks.select("track_id"), link_tracks(candidates, _MATCH_KEYS)
    )
    return components.toDF("track_id", "object_id", "n_tracks")
