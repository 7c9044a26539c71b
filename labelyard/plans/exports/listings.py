"""Ad hoc queries for inspecting jobs and labels. Nothing here writes to the warehouse."""

from collections.abc import Sequence
from datetime import date
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, desc_nulls_last, lit

from labelyard import defaults
from labelyard.functions.escapes import python_literal
from labelyard.operators.annotations import (
    get_job_annotations,
    join_labels_and_images,
    get_job_shapes,
)
from labelyard.operators.jobs import (
    all_jobs,
    is_accepted,
    jobs_with_task,
    project_jobs,
    is_updated_on_or_before,
    is_updated_day_before,
)
from labelyard.operators.legacy_fill import LegacyFill
from labelyard.operators.narrowing import prune_to_job
from labelyard.operators.numbering import number_in_order
from labelyard.sources import Source, Tables, held_source, open_source


def job_selection(
    spark: SparkSession,
    source: Source,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Return each job's task and project, with flags for the exports that select it on `run_date`.

    Use this to find out why a job is missing from an export without running that export.
    """
    tables = open_source(spark, source)
    project_flags = tables.projects.select(
        "project_id", col("project_id").isin(list(project_ids)).alias("chosen")
    )
    export_filters = {
        "in_all": col("chosen"),
        "in_validated": col("chosen") & is_accepted(),
        "in_listing": is_accepted() & is_updated_on_or_before(run_date),
        "in_prior_day": is_accepted() & is_updated_day_before(run_date),
    }
    flags = [
        coalesce(cond, lit(False)).alias(name) for name, cond in export_filters.items()
    ]
    jobs = all_jobs(tables).join(project_flags, "project_id", "left")
    return jobs.select("job_id", "task_id", "project_id", *flags)


def shape_labels(
    spark: SparkSession,
    source: Source,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Return the projects' static shapes, in any stage, with their image path and class name."""
    tables = open_source(spark, source)
    shapes = join_labels_and_images(
        get_job_shapes(project_jobs(tables, project_ids), tables), tables
    )
    return shapes.select("job_id", "path", "name", "points")


def _get_manual_annotations(tables: Tables, run_date: date) -> DataFrame:
    jobs = jobs_with_task(tables).filter(
        is_accepted() & is_updated_on_or_before(run_date)
    )
    return join_labels_and_images(get_job_annotations(jobs, tables), tables)


def keyframe_listing(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """List the manual annotations of all jobs accepted up to `run_date`, in any project.

    These are the static shapes and raw keyframes. Tracks aren't filled, and annotations are kept
    even if they are outside the image, on a deleted frame or beyond the segment.
    """
    annotations = _get_manual_annotations(open_source(spark, source), run_date)
    return annotations.select("kind", "path", "name", "points")


def listing_print(
    spark: SparkSession,
    source: Source,
    run_date: date = defaults.RUN_DATE,
    out: TextIO | None = None,
) -> DataFrame:
    """Format the full `keyframe_listing`, ordered by job, as lines like `('a.jpg', None, '1,2,3,4')`.

    A job's shapes come before its keyframes. The numbered lines are returned and, if `out` is
    given, written to it one partition at a time. The CLI writes them to standard output.
    """
    literals = [python_literal(col(name)) for name in ("path", "name", "points")]
    line = concat(lit("("), concat_ws(", ", *literals), lit(")")).alias("line")
    sort_keys = ["job_id", "kind", "row_id", "image_id"]
    with held_source(spark, source) as tables:
        annotations = _get_manual_annotations(tables, run_date).select(*sort_keys, line)
        numbered_rows = number_in_order(annotations, sort_keys, "place")
    lines = numbered_rows.selectExpr("place + 1 AS line_no", "job_id", "kind", "line")
    if out is not None:
        out.writelines(
            f"{text}\n" for (text,) in lines.select("line").toLocalIterator(True)
        )
    return lines


def label_union(
    spark: SparkSession,
    source: Source,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Return the rows of `export_all` with the job, kind, frame and stage that the CSV omits.

    Use this to trace an incorrect exported label back to its source annotation.
    """
    tables = open_source(spark, source)
    return LegacyFill.of(tables, project_jobs(tables, project_ids), "stage").labels()


def _job_with_most_shapes(tables: Tables) -> int | None:
    shape_counts = tables.jobs.join(
        tables.shapes.groupBy("job_id").count(), "job_id", "left"
    )
    top_job = (
        shape_counts.orderBy(desc_nulls_last("count"), "job_id")
        .select("job_id")
        .first()
    )
    return top_job.job_id if top_job else None


def single_job_labels(
    spark: SparkSession, source: Source, job_id: int | None = None
) -> DataFrame:
    """Return the legacy export labels for one job, or no rows if the job is invalid.

    `job_id` defaults to the job with the most static shapes. Reads of the large tables are pruned
    to that job. Work is partitioned by track and frame, so a large job uses the whole cluster.
    """
    tables = open_source(spark, source)
    if job_id is None:
        job_id = _job_with_most_shapes(tables)
    tables = prune_to_job(tables, job_id)
    return LegacyFill.of(
        tables, all_jobs(tables).filter(col("job_id") == lit(job_id))
    ).labels()
