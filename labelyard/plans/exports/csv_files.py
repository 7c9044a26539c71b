"""Deterministic CSV rendering of exports, and round trips through their external tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelyard import defaults
from labelyard.functions.csv_text import HEADER, format_csv_line
from labelyard.operators.annotations import join_labels_and_images, get_job_shapes
from labelyard.operators.jobs import is_accepted, project_jobs
from labelyard.operators.legacy_fill import LegacyFill
from labelyard.operators.numbering import number_in_order, number_slots, with_slots
from labelyard.operators.relations import literal_table, union_all
from labelyard.sources import Source, held_source, open_source
from labelyard.storage.csv_export import (
    ALL_LABELS_EXPORT,
    LABEL_COLUMNS,
    ROW_INDEX,
    validated_export,
)
from labelyard.storage.scratch import materialize
from labelyard.storage.warehouse import Destination, open_warehouse


def export_csv_lines(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Render the validated export as numbered lines that are byte-identical across runs.

    Labels are sorted by code point, so that two days' files can be compared or checksummed. Line 0
    is the header. The text is written to `rendered/validated_YYYYMMDD.csv`, whose part files form
    one CSV file when concatenated in name order.
    """
    with held_source(spark, source) as tables:
        jobs = project_jobs(tables, project_ids).filter(is_accepted())
        labels = LegacyFill.of(tables, jobs).labels().select(*LABEL_COLUMNS)
        indexed_labels = number_in_order(labels, LABEL_COLUMNS, ROW_INDEX)
    records = indexed_labels.select(
        (col(ROW_INDEX) + 1).alias("line_no"),
        format_csv_line(col(ROW_INDEX), *map(col, LABEL_COLUMNS)).alias("line"),
    )
    lines = literal_table(spark, line_no=[0], line=[HEADER]).unionByName(records)

    store = open_warehouse(spark, warehouse)
    with store.switching(f"rendered/{validated_export(run_date).folder}") as folder:
        lines.select("line").write.mode("overwrite").text(folder)
    return lines


def export_read_back(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
) -> DataFrame:
    """Publish the projects' static shapes in both CSV layouts and read them back from the tables.

    This round trip shows on real names and outlines that commas, quotes and line breaks don't shift
    columns. Only the distinction between null and empty strings is lost. File and table names are
    prefixed with `shapes_`, so the daily exports are unaffected.
    """
    tables = open_source(spark, source)
    store = open_warehouse(spark, warehouse)
    shapes = join_labels_and_images(
        get_job_shapes(project_jobs(tables, project_ids), tables), tables
    )
    labels = shapes.select("path", "name", "points").toDF(*LABEL_COLUMNS)
    indexed_labels = number_slots(materialize(with_slots(labels), "labels"), ROW_INDEX)

    layouts = {"validated": validated_export(run_date), "all": ALL_LABELS_EXPORT}
    results = []
    for layout, daily_export in layouts.items():
        export = replace(
            daily_export,
            stem=f"shapes_{daily_export.stem}",
            table=f"shapes_{daily_export.table}",
        )
        export.publish(store, indexed_labels)
        results.append(
            export.read(store).select(lit(layout).alias("layout"), *LABEL_COLUMNS)
        )
    return union_all(results)
