"""Referential integrity audits: orphan rows and the data loss they cause in the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from labelyard.operators.annotations import all_annotations
from labelyard.operators.relations import prepare_skew_join_lookup, union_all
from labelyard.sources import Source, open_source

# The foreign keys of the annotation database, as (table, column, referenced table).
FOREIGN_KEYS = (
    ("engine_task", "project_id", "engine_project"),
    ("engine_task", "data_id", "engine_data"),
    ("engine_image", "data_id", "engine_data"),
    ("engine_segment", "task_id", "engine_task"),
    ("engine_job", "segment_id", "engine_segment"),
    ("engine_labeledshape", "job_id", "engine_job"),
    ("engine_labeledshape", "label_id", "engine_label"),
    ("engine_labeledtrack", "job_id", "engine_job"),
    ("engine_labeledtrack", "label_id", "engine_label"),
    ("engine_trackedshape", "track_id", "engine_labeledtrack"),
)


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List every source row that references a missing row, once per foreign key violation.

    Null keys are not violations, and only direct references are checked.
    """
    tables = open_source(spark, source)

    def find_orphans(table: str, column: str, parent_table: str) -> DataFrame:
        references = tables.read(table).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col("id").alias("row_id"),
            col(column).alias("missing_id"),
        )
        join_condition = col("missing_id") == col("id")
        return references.filter(isnotnull("missing_id")).join(
            tables.read(parent_table), join_condition, "anti"
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def export_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count shapes and keyframes that resolve to an image and a class, and the rest by reason.

    The exports silently drop unresolved rows; their outcome is the first missing reference. Per
    kind, project and outcome, n_source counts source rows and n_rows the labels they produce.
    """
    tables = open_source(spark, source)

    def with_match_flag(df: DataFrame, entity: str) -> DataFrame:
        return df.withColumn(f"has_{entity}", lit(True))

    jobs = (
        with_match_flag(tables.jobs, "job")
        .join(with_match_flag(tables.segments, "segment"), "segment_id", "left")
        .join(with_match_flag(tables.tasks, "task"), "task_id", "left")
    )
    image_counts = tables.images.groupBy("data_id", "frame").agg(
        count("*").alias("n_images")
    )
    null_checks = {
        "no_track": "job_id",
        "no_job": "has_job",
        "no_segment": "has_segment",
        "no_task": "has_task",
        "no_label": "has_label",
        "no_image": "n_images",
    }
    drop_reason = coalesce(
        *[when(isnull(column), outcome) for outcome, column in null_checks.items()]
    )
    n_rows = when(drop_reason.isNull(), col("count") * col("n_images")).otherwise(0)
    return (
        all_annotations(tables)
        .join(with_match_flag(tables.labels, "label"), "label_id", "left")
        .groupBy("kind", "job_id", "frame", "has_label")
        .count()
        .join(jobs, "job_id", "left")
        .join(
            prepare_skew_join_lookup(image_counts, "frame"),
            ["data_id", "frame"],
            "left",
        )
        .groupBy(
            "kind",
            "project_id",
            coalesce(drop_reason, lit("resolved")).alias("outcome"),
        )
        .agg(F.sum("count").alias("n_source"), F.sum(n_rows).alias("n_rows"))
    )
