"""The corrected label table: full builds and incremental updates from the job change feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from labelyard import defaults
from labelyard.operators.changes import is_accepted_after_change
from labelyard.operators.corrected_fill import (
    LABEL_TABLE_SCHEMA,
    label_table,
    scale_partitions_for,
)
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.narrowing import prune_to_jobs
from labelyard.plans.workflow.job_states import JobStates
from labelyard.sources import Source, Tables, held_source, open_source
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.versioned import VersionedTable
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse


@releasing_scratch()
def label_table_build(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Build a flat table of every static shape and visible track on every non-deleted image.

    Covers all projects and stages, and fills tracks using the corrected rules. Overwrites
    `label_table`, which is partitioned by project.
    """
    store = open_warehouse(spark, warehouse)
    with held_source(spark, source) as tables, scale_partitions_for(tables):
        return store.publish(
            "label_table", label_table(tables), partition_by=["project_id"]
        )


class AcceptedLabels:
    """A versioned table of the labels of accepted jobs, driven by a job state table.

    Version n of the labels corresponds to version n of the states. If a run is interrupted between
    the two writes, the next `catch_up` detects the lag and brings the labels back in sync.
    """

    def __init__(self, tables: Tables, store: Warehouse):
        self.tables = tables
        self.states = JobStates(store, "accepted_labels/job_states")
        self.labels = VersionedTable(
            store, "accepted_labels/rows", LABEL_TABLE_SCHEMA, ["job_id"]
        )

    def start(self) -> None:
        """Load the labels of the jobs accepted in the source, unless the table already exists."""
        self.states.start(self.tables.jobs)
        self.catch_up()

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of job changes idempotently."""
        self.states.merge(changes)
        self.catch_up()

    @releasing_scratch()
    def catch_up(self) -> None:
        """Insert labels for newly accepted jobs and delete those of jobs no longer accepted."""
        current_version = self.labels.latest_version()
        target_version = self.states.table.latest_version()
        if current_version == target_version:
            return
        before = self._accepted(
            -1 if current_version is None else current_version, "was"
        )
        after = self._accepted(target_version, "is")
        changed_jobs = before.join(after, "job_id", "full").filter(
            isnull("was") | isnull("is")
        )
        changed_jobs = materialize(changed_jobs, "flipped-jobs")
        newly_accepted = changed_jobs.filter(col("is"))
        tables = (
            self.tables
            if current_version is None
            else prune_to_jobs(self.tables, newly_accepted)
        )
        labels = label_table(
            tables, jobs_with_task(tables).join(newly_accepted, "job_id", "left_semi")
        )
        self.labels.write_delta(target_version, labels, keys=changed_jobs)

    def _accepted(self, version: int, flag_col: str) -> DataFrame:
        states = self.states.table.read(version)
        return states.filter(is_accepted_after_change()).select(
            "job_id", lit(True).alias(flag_col)
        )


def validated_table_upsert(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    feed_cuts: Sequence[datetime] = defaults.FEED_CUTOFFS,
) -> DataFrame:
    """Incrementally update `accepted_labels` from the change feed, avoiding a full re-export.

    The feed is split into batches by arrival time at `feed_cuts`. Each batch writes only the
    labels of newly accepted jobs and the ids of reopened or deleted ones. Changes older than the
    stored state are ignored. Returns the table, which has the label table's schema.
    """
    tables = open_source(spark, source)
    store = open_warehouse(spark, warehouse)
    accepted = AcceptedLabels(tables, store)
    accepted.start()
    for batch in accepted.states.unread_batches(tables.changes, feed_cuts):
        accepted.merge(batch)
    store.register_view("accepted_labels", accepted.labels.sql())
    return accepted.labels.read()
