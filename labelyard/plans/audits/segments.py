"""Audit for gaps and overlaps in segment coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from labelyard.operators.ordered import position_window
from labelyard.sources import Source, open_source


def segment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Split each task's frames into ranges by the number of segments covering them.

    A range with 0 segments is an unlabelled gap; one with 2 or more is exported multiple times.
    Only the frames at which the count changes are processed, so long segments cost nothing extra.
    """
    start = col("start_frame").cast("bigint")
    end_exclusive = col("stop_frame").cast("bigint") + 1
    boundary_events = stack(lit(2), start, lit(1), end_exclusive, lit(-1)).alias(
        "frame", "step"
    )
    deltas = (
        open_source(spark, source)
        .segments.filter(start < end_exclusive)
        .select("task_id", boundary_events)
        .groupBy("task_id", "frame")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    window = position_window(["task_id"], "frame")
    running_totals = window.sum_before(deltas, "n_before", col("step"))
    return (
        window.neighbours(running_totals, following={"next_frame": "frame"})
        .filter(col("next_frame").isNotNull())
        .select(
            "task_id",
            col("frame").cast("int").alias("first_frame"),
            (col("next_frame") - 1).cast("int").alias("last_frame"),
            (col("n_before") + col("step")).alias("n_segments"),
        )
    )
