"""Numeric bounding boxes for shapes and tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from labelyard.functions import boxes
from labelyard.operators.corrected_fill import CorrectedFill
from labelyard.operators.ordered import position_window
from labelyard.operators.outlines import with_bounding_box
from labelyard.operators.words import (
    with_frame_bitmask,
    explode_frames,
    explode_large_range_bitmasks,
)
from labelyard.sources import Source, open_source


def _get_latest_keyframes(keyframes: DataFrame) -> DataFrame:
    """Return track_id, frame, outside and box of the latest keyframe per track and frame.

    Keyframes with a null `outside` flag are ignored.
    """
    # Parsing first leaves only fixed-size values, which can be aggregated without a sort.
    latest = (
        with_bounding_box(keyframes.filter(col("outside").isNotNull()))
        .select("keyframe_id", "track_id", "frame", "outside", "box.*")
        .groupBy("track_id", "frame")
        .agg(
            *[
                max_by(name, "keyframe_id").alias(name)
                for name in ("outside", *boxes.CORNERS)
            ]
        )
    )
    box = when(isnotnull("x_min"), struct(*boxes.CORNERS))
    return latest.select("track_id", "frame", "outside", box.alias("box"))


def _with_next_keyframe(keyframes: DataFrame) -> DataFrame:
    lead_cols = {f"next_{name}": name for name in ("frame", "outside", "box")}
    return position_window(["track_id"], "frame").neighbours(
        keyframes, following=lead_cols
    )


def shape_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every static shape's points into a bounding box, and flag invalid points.

    The status is `ok`, `missing`, `not_numeric` or `bad_count`; only `ok` rows have a box. Negative
    values, swapped corners and zero areas are considered valid.
    """
    box = col("box")
    status = when(box.isNotNull(), "ok").otherwise(
        boxes.invalid_points_reason(col("points"))
    )
    return with_bounding_box(open_source(spark, source).shapes).select(
        "shape_id",
        status.alias("status"),
        "n_vertices",
        "box.*",
        boxes.area(box).alias("area"),
    )


def track_interpolation(spark: SparkSession, source: Source) -> DataFrame:
    """Fill tracks by linearly interpolating bounding boxes between consecutive keyframes.

    Visibility follows the rules of `track_fill_intended`, but only the latest keyframe on each
    frame is used. A box is forward-filled if the next keyframe is missing or has invalid points.
    """
    tables = open_source(spark, source)
    fill = CorrectedFill.of(tables)
    latest = _get_latest_keyframes(tables.keyframes)
    last_frame = coalesce(col("next_frame") - 1, "stop_frame")
    spans = (
        _with_next_keyframe(fill.live_in_track(with_frame_bitmask(latest)))
        .filter(~col("outside") & col("box").isNotNull())
        .withColumns({"first_frame": col("frame"), "last_frame": last_frame})
        .select(
            "data_id",
            "track_id",
            "first_frame",
            "last_frame",
            "next_frame",
            "box",
            "next_box",
        )
    )
    start = col("first_frame").cast("double")
    fraction = (col("frame") - start) / (col("next_frame") - start)

    def interpolate(corner: str) -> Column:
        value = col("box")[corner]
        next_value = col("next_box")[corner]
        return coalesce(value + (next_value - value) * fraction, value).alias(corner)

    frames = explode_frames(
        fill.undeleted(explode_large_range_bitmasks(spans, "track_id"))
    )
    return frames.select("track_id", "frame", *map(interpolate, boxes.CORNERS))


def stale_carry_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Find frame ranges where a forward-filled shape is stale by the next keyframe.

    These are consecutive visible keyframes, with frames between them, whose boxes have an IoU below
    0.5. The forward-filled labels between them are likely to be inaccurate.
    """
    iou = boxes.iou(col("box"), col("next_box"))
    return (
        _with_next_keyframe(_get_latest_keyframes(open_source(spark, source).keyframes))
        .filter(~col("outside") & ~col("next_outside"))
        .filter(col("box").isNotNull() & col("next_box").isNotNull())
        .filter(col("next_frame") - 1 > col("frame"))
        .filter(iou < boxes.IOU_THRESHOLD)
        .select(
            "track_id",
            col("frame").alias("from_frame"),
            col("next_frame").alias("to_frame"),
            iou.alias("overlap"),
        )
    )
