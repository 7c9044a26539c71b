"""Process the job change feed (CDC), in which events may be late, duplicated or missing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from labelyard.functions.dates import utc_day
from labelyard.operators.jobs import is_accepted
from labelyard.operators.ordered import AnyWindow, apply_ordered_window

# The `op` value that deletes a job. Any other value is treated as an upsert.
DELETE = "delete"

# Event-time ordering of a job's changes. Arrival time is ignored.
CHANGE_ORDER = ("updated_date", "change_id")

STATE_COLUMNS = ("job_id", *CHANGE_ORDER, "op", "segment_id", "stage")
STATE_SCHEMA = (
    "job_id bigint, updated_date timestamp, change_id bigint, op string, segment_id bigint, "
    "stage string"
)


def is_delete() -> Column:
    """Return whether a change deletes its job. Never null."""
    return col("op").eqNullSafe(DELETE)


def is_accepted_after_change() -> Column:
    """Return whether the job exists and is accepted after a change. Never null."""
    return is_accepted() & ~is_delete()


def jobs_to_states(jobs: DataFrame) -> DataFrame:
    """Project job rows to `STATE_COLUMNS`. A change with the same timestamp takes precedence."""
    null_change_columns = {
        "change_id": lit(None).cast("bigint"),
        "op": lit(None).cast("string"),
    }
    return jobs.withColumns(null_change_columns).select(*STATE_COLUMNS)


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each value of `keys`, treating null dates as oldest.

    Uses an aggregate so that frequently changed jobs are reduced map-side before the shuffle.
    """
    value_columns = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER)
    ]
    latest = F.max(struct(*CHANGE_ORDER, *value_columns)).alias("last")
    return changes.groupBy(*keys).agg(latest).select(*keys, "last.*")


def get_latest_daily_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per job and UTC `day`."""
    return get_latest_changes(
        changes.withColumn("day", utc_day(col("updated_date"))), "job_id", "day"
    )


def split_by_arrival(
    changes: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split the feed into batches by `logged_at`. Each cutoff starts a new batch (inclusive)."""
    batches, remaining = [], changes
    for cutoff in sorted(cutoffs):
        batches.append(remaining.filter(col("logged_at") < lit(cutoff)))
        remaining = changes.filter(col("logged_at") >= lit(cutoff))
    return [*batches, remaining]


def _build_state_intervals(window: AnyWindow, steps: DataFrame) -> DataFrame:
    steps = window.neighbours(
        steps,
        previous={"previous_id": "change_id", "previous_state": "state"},
        following={"next_date": "updated_date", "next_state": "state"},
    )
    state = col("state")
    starts_interval = (
        isnull("previous_id") | ~state.eqNullSafe(col("previous_state"))
    ).cast("int")
    ends_interval = ~state.eqNullSafe(col("next_state"))
    return (
        window.sum_before(steps, "earlier_stays", starts_interval)
        .groupBy(
            "job_id", (col("earlier_stays") + starts_interval).alias("version"), "state"
        )
        .agg(
            F.min("updated_date").alias("valid_from"),
            F.max(when(ends_interval, col("next_date"))).alias("valid_to"),
            count("*").alias("n_changes"),
            F.max(when(ends_interval, col("next_state"))).alias("next_state"),
        )
    )


def build_stage_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per job and contiguous interval in a state.

    The columns are job_id, version (from 1), state (a stage or `deleted`), valid_from, valid_to,
    n_changes and next_state. valid_to and next_state are null for the current interval.
    """
    state = when(is_delete(), "deleted").otherwise(col("stage")).alias("state")
    steps = changes.select("job_id", *CHANGE_ORDER, state).distinct()
    return apply_ordered_window(steps, ["job_id"], CHANGE_ORDER, _build_state_intervals)
