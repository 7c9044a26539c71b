"""Daily CSV exports of all labels in the selected projects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from labelyard import defaults
from labelyard.concurrency import run_concurrently
from labelyard.operators.corrected_fill import label_table
from labelyard.operators.jobs import is_accepted, project_jobs
from labelyard.operators.legacy_fill import LegacyFill
from labelyard.operators.numbering import number_slots, with_slots
from labelyard.plans.exports.quarantine import build_validated_fill, write_quarantine
from labelyard.sources import Source, Tables, held_source, open_source
from labelyard.storage.csv_export import (
    ALL_LABELS_EXPORT,
    LABEL_COLUMNS,
    ROW_INDEX,
    CsvExport,
    corrected_export,
    validated_export,
)
from labelyard.storage.scratch import stores_result
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse


def _publish(store: Warehouse, export: CsvExport, labels: DataFrame) -> DataFrame:
    """Write materialized labels as `export` and return them.

    Unlike the CSV, the returned DataFrame distinguishes nulls from empty strings.
    """
    export.publish(store, number_slots(labels, ROW_INDEX))
    return labels.select(*LABEL_COLUMNS)


@stores_result
def _legacy_labels(
    tables: Tables, jobs: DataFrame, store: Warehouse, export: CsvExport, strict: bool
) -> DataFrame:
    fill = build_validated_fill(tables, jobs, strict=strict)
    labels, _ = run_concurrently(
        store.spark,
        fill.labels,
        lambda: write_quarantine(store, export.name, fill.faults),
    )
    return with_slots(labels.select(*LABEL_COLUMNS))


@stores_result
def _corrected_labels(tables: Tables, jobs: DataFrame) -> DataFrame:
    return with_slots(label_table(tables, jobs).select(*LABEL_COLUMNS))


def export_validated(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
    strict: bool = False,
) -> DataFrame:
    """Export every label of the projects' accepted jobs as `validated_YYYYMMDD.csv`.

    Labels include static shapes and tracks filled using the legacy rules. The export becomes a
    partition of the `labels` table, and rerunning a date overwrites only that partition. Invalid
    jobs are quarantined or, if `strict` is set, fail the run before anything is written.
    """
    store = open_warehouse(spark, warehouse)
    export = validated_export(run_date)
    with held_source(spark, source) as tables:
        jobs = project_jobs(tables, project_ids).filter(is_accepted())
        labels = _legacy_labels(tables, jobs, store, export, strict)
    return _publish(store, export, labels).withColumn("run_date", lit(run_date))


def export_all(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
    strict: bool = False,
) -> DataFrame:
    """Export every label of the projects, whatever its review stage, as `all_labels.csv`.

    The export replaces the previous one and is shown by the table `unvalid`. Labels and faulty
    jobs are treated as in `export_validated`.
    """
    store = open_warehouse(spark, warehouse)
    with held_source(spark, source) as tables:
        jobs = project_jobs(tables, project_ids)
        labels = _legacy_labels(tables, jobs, store, ALL_LABELS_EXPORT, strict)
    return _publish(store, ALL_LABELS_EXPORT, labels)


def export_validated_intended(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Export the corrected labels of the projects' accepted jobs as `corrected_YYYYMMDD.csv`.

    Tracks are filled over whole segments and deleted frames are skipped, so no job needs to be
    quarantined. The layout matches `export_validated`; the target table is `corrected_labels`.
    """
    with held_source(spark, source) as tables:
        labels = _corrected_labels(
            tables, project_jobs(tables, project_ids).filter(is_accepted())
        )
    published = _publish(
        open_warehouse(spark, warehouse), corrected_export(run_date), labels
    )
    return published.withColumn("run_date", lit(run_date))


def unvalidated_labels(
    spark: SparkSession,
    source: Source,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Return labels pending acceptance: those in `export_all` but not in any accepted job.

    `n_rows` is each label's occurrence count. Tracks are filled once rather than once per export.
    """
    tables = open_source(spark, source)
    jobs = project_jobs(tables, project_ids).withColumn("accepted", is_accepted())
    return (
        LegacyFill.of(tables, jobs, "accepted")
        .labels()
        .groupBy(*LABEL_COLUMNS)
        .agg(count("*").alias("n_rows"), bool_or("accepted").alias("accepted"))
        .filter(~col("accepted"))
        .drop("accepted")
    )
