"""Validate an export's jobs before anything is written, and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from labelyard.errors import InvalidAnnotationJobs
from labelyard.operators.jobs import all_jobs
from labelyard.operators.legacy_fill import LegacyFill, find_job_errors
from labelyard.operators.legacy_jobs import LegacyJobs
from labelyard.sources import Source, Tables, open_source
from labelyard.storage.scratch import releasing_scratch
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_MAX_JOBS_IN_ERROR = 5


def raise_on_faults(invalid_jobs: DataFrame) -> None:
    """Raise `InvalidAnnotationJobs` if `invalid_jobs` (job_id, reason) has any rows."""
    if sample_rows := invalid_jobs.orderBy("job_id").take(_MAX_JOBS_IN_ERROR):
        details = ", ".join(f"{row.job_id} ({row.reason})" for row in sample_rows)
        raise InvalidAnnotationJobs(
            f"{invalid_jobs.count()} job(s) can't be exported, among them {details}"
        )


def build_validated_fill(
    tables: Tables, jobs: DataFrame, *job_columns: str, strict: bool
) -> LegacyFill:
    """Validate `jobs` and return their `LegacyFill`.

    If `strict` is set, any invalid job raises `InvalidAnnotationJobs`.
    """
    fill = LegacyFill.of(tables, jobs, *job_columns)
    if strict:
        raise_on_faults(fill.faults)
    return fill


def write_quarantine(
    store: Warehouse, export_name: str, invalid_jobs: DataFrame
) -> None:
    """Write the jobs excluded from an export, with their reasons, under `quarantine/`."""
    store.replace(f"quarantine/{export_name}", invalid_jobs.select("job_id", "reason"))


@releasing_scratch()
def job_integrity(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Report every job that the legacy exports would quarantine, with its first failure reason.

    All projects and stages are checked so that a job can be fixed before it is exported. Reasons
    are listed in `labelyard.operators.legacy_jobs.FAULTS`. The report is stored as `job_integrity`.
    """
    tables = open_source(spark, source)
    invalid_jobs = find_job_errors(LegacyJobs.of(tables, all_jobs(tables)))
    return open_warehouse(spark, warehouse).replace("job_integrity", invalid_jobs)
