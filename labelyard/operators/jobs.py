"""Filter annotation jobs and resolve their segment, task, upload and project."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from labelyard.functions.dates import start_of_utc_day
from labelyard.sources import Tables

# The review stages in order. Matching is exact, so variants such as `Acceptance` don't match.
ANNOTATION, VALIDATION, ACCEPTANCE = STAGES = ("annotation", "validation", "acceptance")


def is_accepted() -> Column:
    """Return whether a job has passed review. Never null."""
    return col("stage").eqNullSafe(ACCEPTANCE)


def is_updated_on_or_before(run_date: date) -> Column:
    """Return whether a job was last updated on or before the UTC day `run_date`."""
    return col("updated_date") < start_of_utc_day(run_date + timedelta(days=1))


def is_updated_day_before(run_date: date, last_run_date: date | None = None) -> Column:
    """Return whether a job was last updated the UTC day before any run date in the given range."""
    updated = col("updated_date")
    day_before = run_date - timedelta(days=1)
    return (updated >= start_of_utc_day(day_before)) & (
        updated < start_of_utc_day(last_run_date or run_date)
    )


def _join_segments_and_tasks(
    tables: Tables, segment_join_type: str, task_join_type: str
) -> DataFrame:
    with_segment = tables.jobs.join(tables.segments, "segment_id", segment_join_type)
    return with_segment.join(tables.tasks, "task_id", task_join_type)


def all_jobs(tables: Tables) -> DataFrame:
    """Return every job with its segment and task columns, null where those rows are missing."""
    return _join_segments_and_tasks(tables, "left", "left")


def jobs_with_segment(tables: Tables) -> DataFrame:
    """Return the rows of `all_jobs` whose segment exists."""
    return _join_segments_and_tasks(tables, "inner", "left")


def jobs_with_task(tables: Tables) -> DataFrame:
    """Return the rows of `all_jobs` whose segment and task exist."""
    return _join_segments_and_tasks(tables, "inner", "inner")


def project_jobs(tables: Tables, project_ids: Sequence[int]) -> DataFrame:
    """Return the rows of `all_jobs` that belong to an existing project in `project_ids`."""
    selected_projects = tables.projects.filter(
        col("project_id").isin(list(project_ids))
    )
    return jobs_with_task(tables).join(selected_projects, "project_id", "left_semi")
