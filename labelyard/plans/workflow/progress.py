"""Current and historical review progress metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from labelyard.functions.dates import utc_day
from labelyard.operators.changes import (
    is_delete,
    get_latest_daily_changes,
    is_accepted_after_change,
)
from labelyard.operators.jobs import STAGES, is_accepted, jobs_with_task
from labelyard.sources import Source, open_source


def review_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's job count per stage and its share of accepted frames.

    n_other counts jobs with a null or unrecognised stage. Frames are counted per job from its
    segment, including deleted frames and frames shared with other jobs.
    """
    tables = open_source(spark, source)
    stage = col("stage")
    segment_length = greatest(
        col("stop_frame").cast("bigint") - col("start_frame") + 1, lit(0)
    )
    counts = {
        **{f"n_{name}": count_if(stage == name) for name in STAGES},
        "n_other": count_if(stage.isNull() | ~stage.isin(*STAGES)),
        "n_frames": F.sum(segment_length),
    }
    accepted_frames = F.sum(when(is_accepted(), segment_length).otherwise(0))
    project_stats = (
        jobs_with_task(tables)
        .groupBy("project_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            try_divide(accepted_frames, counts["n_frames"]).alias("accepted_share"),
        )
    )
    return tables.projects.join(project_stats, "project_id", "left").fillna(
        0, list(counts)
    )


def daily_stage_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the job count per stage at the end of every UTC day in the change feed.

    Uses a running sum of net daily entries and exits, which avoids a row per job per day.
    """
    changes = open_source(spark, source).changes
    day, stage = col("day"), col("stage")
    # In both windows, each partition has at most one row per calendar day.
    job_window = Window.partitionBy("job_id").orderBy("day")
    stage_window = Window.partitionBy("stage").orderBy("day")
    last_day = changes.select(utc_day(F.max("updated_date"))).scalar()
    deltas = stack(lit(2), day, lit(1), col("next_day"), lit(-1)).alias("day", "move")
    return (
        get_latest_daily_changes(changes.drop("segment_id", "logged_at"))
        .withColumn("next_day", lead(day).over(job_window))
        .filter(~is_delete() & stage.isNotNull())
        .select(stage, deltas)
        .filter(day.isNotNull())
        .groupBy(stage, day)
        .agg(F.sum("move").alias("net"))
        .withColumns(
            {
                "n_jobs": F.sum("net").over(stage_window),
                "until": date_sub(lead(day).over(stage_window), 1),
            }
        )
        .filter(col("n_jobs") > 0)
        .withColumn("days", sequence(day, coalesce("until", last_day)))
        .select(explode("days").alias("day"), stage, "n_jobs")
    )


def missed_increment_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find accepted jobs that a midnight incremental load from the change feed would have missed.

    These jobs were accepted as of the end of a day, but the change arrived after the cutoff for
    the run_date load. days_late is 0 if the change arrived on run_date itself.
    """
    run_date = date_add("day", 1)
    days_late = datediff(utc_day(col("logged_at")), run_date)
    return (
        get_latest_daily_changes(open_source(spark, source).changes.drop("segment_id"))
        .filter(is_accepted_after_change() & (days_late >= 0))
        .select(
            "job_id",
            run_date.alias("run_date"),
            "change_id",
            days_late.alias("days_late"),
        )
    )
