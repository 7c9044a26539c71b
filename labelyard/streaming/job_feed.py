"""Streaming metrics from the job change feed.

None of these jobs sets a watermark, so late changes are always counted and duplicates are always
detected, regardless of delay. State therefore grows with the feed, by a few bytes per job or
change. It is kept on disk in RocksDB unless the session configures another state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from labelyard.functions.dates import (
    HOUR_MICROS,
    MINUTE_MICROS,
    micros_between,
    period_number,
    utc_day,
)
from labelyard.operators.changes import (
    CHANGE_ORDER,
    is_accepted_after_change,
    get_latest_changes,
)
from labelyard.operators.relations import union_all
from labelyard.sources import Source
from labelyard.storage.scratch import materialize
from labelyard.storage.warehouse import Destination
from labelyard.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

# A change is late if it reached the feed more than this long after its event time.
_LATE_AFTER_MICROS = HOUR_MICROS

# Maximum gap between consecutive saves in the same work session.
_SESSION_GAP_MICROS = 30 * MINUTE_MICROS

_STAGE_COUNTS_SCHEMA = "day date, stage string, n_changes bigint, n_late bigint"
_JOB_CLASS_COUNTS_SCHEMA = "job_id bigint, class string, n_shapes bigint"
_SESSIONS_SCHEMA = (
    "job_id bigint, started_at timestamp, ended_at timestamp, n_changes bigint"
)


def _read_deduplicated_changes(job: StreamJob, *columns: str) -> DataFrame:
    return (
        job.stream("job_changes")
        .select("change_id", *columns)
        .dropDuplicates(["change_id"])
    )


def stream_stage_counts(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count job changes per UTC day and stage, and return the stored counts.

    `n_late` counts the changes that reached the feed more than an hour after their event time.
    """
    job = StreamJob(spark, "stage_counts", source, warehouse, pace)
    counts_table = job.table("counts", _STAGE_COUNTS_SCHEMA)
    is_late = micros_between(col("updated_date"), col("logged_at")) > _LATE_AFTER_MICROS
    counts = (
        _read_deduplicated_changes(job, "stage", "updated_date", "logged_at")
        .groupBy(utc_day(col("updated_date")).alias("day"), "stage")
        .agg(count("*").alias("n_changes"), count_if(is_late).alias("n_late"))
    )

    def publish_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write_full(batch_id, batch_df)
        job.show(counts_table)

    job.run(counts.writeStream.outputMode("complete").foreachBatch(publish_counts))
    return counts_table.read()


def stream_accepted_counts(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running per-class counts of accepted static shapes and their jobs.

    Counts increase when jobs are accepted and decrease when they are reopened or deleted. Each
    job's contribution is stored so it can be retracted exactly. Returns the stored counts.
    """
    job = StreamJob(spark, "accepted_counts", source, warehouse, pace)
    shapes_per_job = materialize(
        job.tables.shapes.join(job.tables.labels, "label_id")
        .groupBy("job_id", col("name").alias("class"))
        .agg(count("*").alias("n_shapes")),
        "job-classes",
    )
    contributions_table = job.table(
        "shares", _JOB_CLASS_COUNTS_SCHEMA, ["job_id"], sorted_by="job_id"
    )
    counts_table = job.table("counts", "class string, n_shapes bigint, n_jobs bigint")

    def to_deltas(contributions: DataFrame, sign: int) -> DataFrame:
        n_shapes = (sign * col("n_shapes")).alias("n_shapes")
        return contributions.select("class", n_shapes, lit(sign).alias("n_jobs"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_jobs = job.keep("touched_jobs", batch_df)
        additions = shapes_per_job.join(
            changed_jobs.filter("accepted"), "job_id", "left_semi"
        )
        retractions = contributions_table.read_matching(changed_jobs, batch_id - 1)
        contributions_table.write_delta(batch_id, additions, keys=changed_jobs)
        counts_table.write_full(
            batch_id,
            union_all(
                [
                    counts_table.read(batch_id - 1),
                    to_deltas(additions, 1),
                    to_deltas(retractions, -1),
                ]
            )
            .groupBy("class")
            .agg(F.sum("n_shapes").alias("n_shapes"), F.sum("n_jobs").alias("n_jobs"))
            .filter(col("n_jobs") > 0),
        )
        job.show(counts_table)

    changes = job.stream("job_changes").select(
        "job_id", *CHANGE_ORDER, is_accepted_after_change().alias("accepted")
    )
    job.run(
        get_latest_changes(changes, "job_id")
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return counts_table.read()


def _merge_into_sessions(intervals: DataFrame) -> DataFrame:
    """Sessionize each job's intervals, merging those that overlap or are within the session gap."""
    job_window = Window.partitionBy("job_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(max_previous_end, col("started_at")) > _SESSION_GAP_MICROS
    )
    return (
        intervals.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(job_window))
        .groupBy("job_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_changes").alias("n_changes"),
        )
    )


def _get_affected_sessions(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return sessions that overlap or are within the session gap of their job's new intervals."""

    def explode_hour_buckets(padding_micros: int) -> Column:
        offsets = (("started_at", -padding_micros), ("ended_at", padding_micros))
        bounds = [
            timestamp_micros(unix_micros(bound) + offset) for bound, offset in offsets
        ]
        return explode(
            sequence(*[period_number(bound, HOUR_MICROS) for bound in bounds])
        )

    old_df = sessions.withColumn("hour", explode_hour_buckets(0)).alias("old")
    new_df = intervals.withColumn(
        "hour", explode_hour_buckets(_SESSION_GAP_MICROS)
    ).alias("new")
    gap_micros = micros_between(
        least("old.ended_at", "new.ended_at"),
        greatest("old.started_at", "new.started_at"),
    )
    join_conditions = (
        expr("old.job_id = new.job_id AND old.hour = new.hour"),
        gap_micros <= _SESSION_GAP_MICROS,
    )
    return (
        old_df.join(new_df, list(join_conditions), "left_semi").drop("hour").distinct()
    )


def stream_work_sessions(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally sessionize each job's saves to measure the time spent on it.

    A gap of more than 30 minutes ends a session, and a late change may merge two sessions. Each
    micro-batch reads only its own jobs' sessions and rewrites only those adjacent to its saves.
    Returns the stored sessions, including open ones.
    """
    job = StreamJob(spark, "work_sessions", source, warehouse, pace)
    sessions = job.table(
        "sessions", _SESSIONS_SCHEMA, ["job_id", "started_at"], sorted_by="job_id"
    )
    half_hour_bucket = period_number(col("updated_date"), _SESSION_GAP_MICROS).alias(
        "half_hour"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Saves in the same half-hour bucket always share a session. Pre-aggregating them limits
        # the window input to 48 new rows per day, even for the busiest job.
        intervals = job.keep(
            "new_stretches",
            batch_df.groupBy("job_id", half_hour_bucket).agg(
                F.min("updated_date").alias("started_at"),
                F.max("updated_date").alias("ended_at"),
                count("*").alias("n_changes"),
            ),
        ).drop("half_hour")
        affected_df = _get_affected_sessions(
            sessions.read_matching(intervals, batch_id - 1), intervals
        )
        sessions.write_delta(
            batch_id,
            _merge_into_sessions(affected_df.unionByName(intervals)),
            keys=affected_df,
        )
        job.show(sessions)

    job.run(
        _read_deduplicated_changes(
            job, "job_id", "updated_date"
        ).writeStream.foreachBatch(process_batch)
    )
    return sessions.read()
