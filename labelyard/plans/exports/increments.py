"""Daily incremental exports of labels from jobs accepted or updated the previous day."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from labelyard import defaults
from labelyard.errors import InvalidRequest
from labelyard.functions.dates import utc_day
from labelyard.operators.jobs import all_jobs, is_accepted, is_updated_day_before
from labelyard.operators.legacy_fill import LegacyFill
from labelyard.operators.narrowing import prune_to_jobs
from labelyard.plans.exports.quarantine import build_validated_fill, write_quarantine
from labelyard.sources import Source, Tables, held_source
from labelyard.storage.csv_export import LABEL_COLUMNS
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_log = logging.getLogger(__name__)

_INCREMENTS_SCHEMA = "file_name string, class string, points string, run_date date"
_LEDGER_SCHEMA = (
    "run_date date, n_jobs bigint, n_quarantined bigint, n_rows bigint, n_files bigint"
)


def _ledger_entry_path(run_date: date) -> str:
    return f"increment_ledger/{run_date:%Y%m%d}"


def _validate_jobs_for_dates(
    tables: Tables, run_dates: Sequence[date], strict: bool
) -> LegacyFill:
    """Validate the jobs due on any of `run_dates`, tagging each with its `run_date`."""
    run_date = date_add(utc_day(col("updated_date")), 1)
    in_range = is_updated_day_before(min(run_dates), max(run_dates))
    is_due = is_accepted() & in_range & run_date.isin(*run_dates)
    tables = prune_to_jobs(tables, tables.jobs.filter(is_due))
    jobs = all_jobs(tables).filter(is_due).withColumn("run_date", run_date)
    return build_validated_fill(tables, jobs, "run_date", strict=strict)


def _write_increment(
    store: Warehouse, run_date: date, invalid_jobs: DataFrame, labels: DataFrame
) -> DataFrame:
    write_quarantine(store, f"increment_{run_date:%Y%m%d}", invalid_jobs)
    partition_path = f"increments/run_date={run_date}"
    increment = store.replace(partition_path, labels.select(*LABEL_COLUMNS))
    store.register(
        "increments", "increments", _INCREMENTS_SCHEMA, partition_by=["run_date"]
    )
    store.add_partition("increments", "run_date", run_date, partition_path)
    return increment


@releasing_scratch()
def export_prior_day(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Export the labels of accepted jobs, in any project, last updated on the previous UTC day.

    The increment becomes a partition of the `increments` Parquet table, and rerunning a date
    overwrites only that partition. Labels and invalid jobs are handled as in `export_validated`.
    """
    store = open_warehouse(spark, warehouse)
    with held_source(spark, source) as tables:
        fill = _validate_jobs_for_dates(tables, [run_date], strict)
        increment = _write_increment(store, run_date, fill.faults, fill.labels())
    return increment.withColumn("run_date", lit(run_date))


def _get_pending_dates(store: Warehouse, dates: Sequence[date]) -> list[date]:
    return [
        run_date
        for run_date in dates
        if not store.is_complete(_ledger_entry_path(run_date))
    ]


@releasing_scratch()
def _export_and_record(
    tables: Tables, store: Warehouse, run_dates: Sequence[date], strict: bool
) -> None:
    """Export `run_dates` from a single source read, recording each completed date in the ledger."""
    fill = _validate_jobs_for_dates(tables, run_dates, strict)
    labels = fill.labels()
    if len(run_dates) > 1:
        # Sort by date so that each per-date read can skip the Parquet pages of other dates.
        labels = materialize(labels.sortWithinPartitions("run_date"), "increments")
    for run_date in run_dates:
        date_filter = col("run_date") == lit(run_date)
        validation_results = fill.verdicts().filter(date_filter)
        invalid_jobs = validation_results.filter(isnotnull("reason"))
        increment = _write_increment(
            store, run_date, invalid_jobs, labels.filter(date_filter)
        )
        ledger_entry = validation_results.unionByName(
            increment, allowMissingColumns=True
        ).agg(
            lit(run_date).alias("run_date"),
            count("job_id").alias("n_jobs"),
            count("reason").alias("n_quarantined"),
            count_if(isnull("job_id")).alias("n_rows"),
            count_distinct(nullif("file_name", lit(""))).alias("n_files"),
        )
        store.replace(_ledger_entry_path(run_date), ledger_entry)


def export_catch_up(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    first_run_date: date = defaults.RUN_DATE - timedelta(days=1),
    last_run_date: date = defaults.RUN_DATE,
    dates_per_run: int = 366,
    strict: bool = False,
) -> DataFrame:
    """Backfill the increments for all incomplete run dates in a range.

    Up to `dates_per_run` dates are processed in one pass over the source, then committed one by
    one. An interrupted run resumes using only the ledger in the warehouse: completed dates are
    skipped and a partially written date is overwritten. Returns the ledger's counts of jobs,
    quarantined jobs, labels and distinct file names for each date.
    """
    if last_run_date < first_run_date or dates_per_run < 1:
        raise InvalidRequest("The range and each run must hold at least one date.")
    store = open_warehouse(spark, warehouse)
    n_days = (last_run_date - first_run_date).days + 1
    dates = [first_run_date + timedelta(days=offset) for offset in range(n_days)]
    for _ in range(0, n_days, dates_per_run):
        if run_dates := _get_pending_dates(store, dates)[:dates_per_run]:
            _log.info("Catching up %s", ", ".join(map(str, run_dates)))
            with held_source(spark, source) as tables:
                _export_and_record(tables, store, run_dates, strict)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        *[store.path(_ledger_entry_path(day)) for day in dates]
    )
