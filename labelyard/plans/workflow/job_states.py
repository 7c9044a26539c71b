"""A replica of the job table, updated incrementally from the change feed."""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from labelyard import defaults
from labelyard.operators.changes import (
    DELETE,
    STATE_COLUMNS,
    STATE_SCHEMA,
    split_by_arrival,
    jobs_to_states,
    get_latest_changes,
)
from labelyard.sources import Source, open_source
from labelyard.storage import files
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.versioned import VersionedTable
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_JOB_COLUMNS = ("job_id", "segment_id", "stage", "updated_date")
_NOT_DELETED = f"op IS DISTINCT FROM '{DELETE}'"

# Maximum number of applied feed periods to track. Beyond this, the two oldest are merged.
_MAX_PERIODS = 16


class JobStates:
    """The latest known state of each job.

    Deleted jobs are kept as tombstones, so a late-arriving older change can't restore them.
    """

    def __init__(self, store: Warehouse, name: str):
        self.table = VersionedTable(
            store, name, STATE_SCHEMA, ["job_id"], sorted_by="job_id"
        )
        self._applied = store.path(f"{name}/_APPLIED")

    def start(self, jobs: DataFrame) -> None:
        """Write the job table as version 0 if no version exists yet."""
        if self.table.latest_version() is None:
            self.table.write_full(0, jobs_to_states(jobs))

    @releasing_scratch()
    def merge(self, changes: DataFrame) -> None:
        """Upsert the jobs whose state changed. Batches may arrive out of order or be replayed."""
        incoming = materialize(
            get_latest_changes(changes.select(*STATE_COLUMNS), "job_id"), "arrived"
        )
        existing = self.table.read_matching(incoming).withColumn("is_known", lit(True))
        # Ties keep the existing row, because the incoming row's null is_known sorts lower.
        latest = get_latest_changes(
            existing.unionByName(incoming, allowMissingColumns=True), "job_id"
        )
        upserts = materialize(latest.filter("is_known IS NULL"), "new-states")
        if not upserts.isEmpty():
            self.table.write_delta(self.table.next_version(), upserts, keys=upserts)

    def unread_batches(
        self, feed: DataFrame, cutoffs: Sequence[datetime]
    ) -> Iterator[DataFrame]:
        """Yield the changes logged outside the applied periods, batched by `split_by_arrival`.

        A batch's period is checkpointed once the caller has processed it, and is pushed down as a
        filter on later feed scans. Its endpoints are re-read, as more changes may be logged there.
        """
        spark = feed.sparkSession
        logged_at = col("logged_at")
        applied_periods = json.loads(files.read_text_file(spark, self._applied) or "[]")
        is_new = lit(True)
        for period in applied_periods:
            start, end = (timestamp_micros(lit(micros)) for micros in period)
            feed = feed.filter((logged_at <= start) | (logged_at >= end))
            is_new &= ~logged_at.between(start, end)
        micros = when(is_new, unix_micros(logged_at))
        for batch in split_by_arrival(feed, cutoffs):
            n_rows, *period = batch.select(
                count("*"), F.min(micros), F.max(micros)
            ).first()
            if n_rows:
                yield batch
            if None not in period:
                applied_periods = sorted([*applied_periods, period])
                if len(applied_periods) > _MAX_PERIODS:
                    applied_periods[:2] = [
                        [
                            applied_periods[0][0],
                            max(applied_periods[0][1], applied_periods[1][1]),
                        ]
                    ]
                files.write_text_file(spark, self._applied, json.dumps(applied_periods))

    def jobs(self) -> DataFrame:
        """Return the current non-deleted jobs: job_id, segment_id, stage, updated_date."""
        return self.table.read().filter(_NOT_DELETED).select(*_JOB_COLUMNS)

    def register(self, view_name: str) -> None:
        """Register the current `jobs` as a catalog view."""
        query = f"SELECT {', '.join(_JOB_COLUMNS)} FROM ({self.table.sql()}) WHERE {_NOT_DELETED}"
        self.table.warehouse.register_view(view_name, query)


def job_state_merge(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    feed_cuts: Sequence[datetime] = defaults.FEED_CUTOFFS,
) -> DataFrame:
    """Merge the change feed into the stored job table `job_states`, and return that table.

    The feed is split into batches by arrival time at `feed_cuts`. The latest change per job wins,
    so late changes, duplicates, deletes and missing inserts are handled safely. Each run reads
    only the changes logged since the previous run, and writes only the jobs they modify.
    """
    tables = open_source(spark, source)
    states = JobStates(open_warehouse(spark, warehouse), "job_states")
    states.start(tables.jobs)
    for batch in states.unread_batches(tables.changes, feed_cuts):
        states.merge(batch)
    states.register("job_states")
    return states.jobs()
