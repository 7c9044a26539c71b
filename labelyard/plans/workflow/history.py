"""Job stage history and stage transition metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from labelyard.functions.dates import HOUR_MICROS, micros_between
from labelyard.operators.changes import build_stage_history
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.ordered import with_row_position
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize
from labelyard.storage.warehouse import Destination, open_warehouse


def job_stage_history(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Build each job's review stage history, with a validity interval per stage (SCD Type 2).

    Updates that don't change the stage only increment n_changes. The result is independent of the
    order in which changes arrived, and is published as `job_stage_history`.
    """
    history = build_stage_history(open_source(spark, source).changes).drop("next_state")
    return open_warehouse(spark, warehouse).publish("job_stage_history", history)


def stage_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-project counts of each stage transition and the time spent in the prior stage.

    Backward transitions (rework) count like any other. The median is exact: durations are ranked
    across Spark tasks rather than collected in a single task.
    """
    tables = open_source(spark, source)
    transition_key = struct(
        "project_id",
        col("state").alias("from_state"),
        col("next_state").alias("to_state"),
    )
    hours = micros_between(col("valid_from"), col("valid_to")) / HOUR_MICROS
    transitions = materialize(
        build_stage_history(tables.changes)
        .dropna(subset="valid_to")
        .join(jobs_with_task(tables).select("job_id", "project_id"), "job_id", "left")
        .select(
            transition_key.alias("move"), hours.alias("hours"), "job_id", "version"
        ),
        "moves",
    )
    transition_stats = transitions.groupBy("move").agg(
        count("*").alias("n_transitions"),
        count_distinct("job_id").alias("n_jobs"),
        avg("hours").alias("mean_hours"),
    )
    is_median_row = F.abs(2 * col("place") + 1 - col("n_transitions")) <= 1
    return (
        with_row_position(
            transitions, ["move"], ["hours", "job_id", "version"], "place"
        )
        .join(prepare_skew_join_lookup(transition_stats, "move"), "move")
        .filter(is_median_row)
        .groupBy("move")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("n_transitions", "n_jobs", "mean_hours")
            ],
            avg("hours").alias("median_hours"),
        )
        .select("move.*", "n_transitions", "n_jobs", "mean_hours", "median_hours")
    )
