"""Bounding box expressions for shapes stored as coordinate strings, `x1,y1,x2,y2,...`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    try_divide,
    when,
)

CORNERS = ("x_min", "y_min", "x_max", "y_max")

# Minimum IoU for two boxes to be treated as the same object.
IOU_THRESHOLD = 0.5

# Possessive quantifiers avoid a backtracking stack on shapes with thousands of vertices.
_NUMBER = r" *+-?+[0-9]{1,9}+(?:\.[0-9]++)?+(?:e-[0-9]{1,2}+)?+ *+"
_VERTEX = "([^,]++),([^,]++)"
_NUMBER_LIST = rf"\A{_NUMBER}(?:,{_NUMBER})*+\z"
_VERTEX_LIST = rf"\A{_NUMBER},{_NUMBER}(?:,{_NUMBER},{_NUMBER})++\z"


def is_valid_points(points: Column) -> Column:
    """Return whether `points` is a list of two or more complete x,y pairs. Never null."""
    return coalesce(points.rlike(_VERTEX_LIST), lit(False))


def invalid_points_reason(points: Column) -> Column:
    """Classify invalid `points` as `missing`, `not_numeric` or `bad_count`."""
    return (
        when(points.isNull() | (points == ""), "missing")
        .when(~points.rlike(_NUMBER_LIST), "not_numeric")
        .otherwise("bad_count")
    )


def parse_coordinates(points: Column) -> Column:
    """Parse `points` into an array of alternating x and y values, or null if invalid."""
    return when(is_valid_points(points), split(points, ",").try_cast("array<double>"))


def split_axes(points: Column, coords: Column) -> Column:
    """Split `points` into a struct of `xs` and `ys`, given `coords` from `parse_coordinates`."""

    # Most shapes have two vertices. The rest use a regex because a lambda would disable codegen.
    def extract_axis(offset: int) -> Column:
        polygon_values = regexp_extract_all(points, lit(_VERTEX), offset + 1)
        return when(size(coords) == 4, array(coords[offset], coords[offset + 2])).when(
            coords.isNotNull(), polygon_values.try_cast("array<double>")
        )

    return struct(extract_axis(0).alias("xs"), extract_axis(1).alias("ys"))


def bounding_box(xs: Column, ys: Column) -> Column:
    """Build a bounding box struct of `CORNERS` from the `split_axes` arrays. Null for null input."""
    bounds = (array_min(xs), array_min(ys), array_max(xs), array_max(ys))
    box = struct(*[bound.alias(corner) for corner, bound in zip(CORNERS, bounds)])
    return when(xs.isNotNull(), box)


def width(box: Column) -> Column:
    """Return the box width, without the +1 used for inclusive pixel coordinates."""
    return box["x_max"] - box["x_min"]


def height(box: Column) -> Column:
    """Return the box height, without the +1 used for inclusive pixel coordinates."""
    return box["y_max"] - box["y_min"]


def area(box: Column) -> Column:
    """Return the area of a box."""
    return width(box) * height(box)


def intersection_area(box_a: Column, box_b: Column) -> Column:
    """Return the intersection area of two boxes."""

    def overlap_length(low: str, high: str) -> Column:
        length = least(box_a[high], box_b[high]) - greatest(box_a[low], box_b[low])
        return greatest(length, lit(0.0))

    return overlap_length("x_min", "x_max") * overlap_length("y_min", "y_max")


def iou(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two boxes, or 0 if the union has zero area."""
    overlap = intersection_area(box_a, box_b)
    return coalesce(try_divide(overlap, area(box_a) + area(box_b) - overlap), lit(0.0))
