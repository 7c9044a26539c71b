"""Parse the `points` strings of shapes and keyframes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, explode, inline

from labelyard.functions import boxes


def with_bounding_box(df: DataFrame) -> DataFrame:
    """Add `n_vertices` and `box`, both null where `points` can't be parsed."""
    points = col("points")
    xs = col("xs")
    ys = col("ys")
    # The generators stop Catalyst from inlining these expressions into every filter that uses them.
    return (
        df.withColumn("numbers", explode(array(boxes.parse_coordinates(points))))
        .select(*df.columns, inline(array(boxes.split_axes(points, col("numbers")))))
        .withColumns({"n_vertices": array_size(xs), "box": boxes.bounding_box(xs, ys)})
        .drop("xs", "ys")
    )


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Return the rows with parseable `points`, adding the columns from `with_bounding_box`."""
    return with_bounding_box(df).filter(col("n_vertices").isNotNull())
