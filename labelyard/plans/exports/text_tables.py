"""Publish both daily exports as Hive text tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from labelyard import defaults
from labelyard.operators.jobs import is_accepted, project_jobs
from labelyard.operators.relations import union_all
from labelyard.plans.exports.quarantine import build_validated_fill, write_quarantine
from labelyard.sources import Source, held_source
from labelyard.storage.csv_export import LABEL_COLUMNS
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.text_table import TextTable
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse


@releasing_scratch()
def warehouse_text_tables(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
    strict: bool = False,
) -> DataFrame:
    """Publish the rows of both daily exports as delimited text that Hive can read natively.

    Commas and line breaks are escaped rather than quoted, and nulls are distinct from empty
    strings. Data files, quarantine records and the DDL scripts `labels.hql` and `unvalid.hql` are
    written to the `hive` directory. `labels` exposes the most recently published date. If the
    session has a Hive catalog, the tables are created there, in `<warehouse database>_text`.
    """
    base_store = open_warehouse(spark, warehouse)
    store = Warehouse(spark, base_store.path("hive"), f"{base_store.database}_text")
    with held_source(spark, source) as tables:
        jobs = project_jobs(tables, project_ids).withColumn("accepted", is_accepted())
        fill = build_validated_fill(tables, jobs, "accepted", strict=strict)
        labels = materialize(fill.labels().select("accepted", *LABEL_COLUMNS), "labels")

    table_filters = {
        TextTable("labels", run_date): "accepted",
        TextTable("unvalid"): "true",
    }
    published = []
    for table, condition in table_filters.items():
        write_quarantine(
            store,
            table.folder,
            fill.verdicts().filter(condition).dropna(subset="reason"),
        )
        published.append(table.publish(store, labels.filter(condition)))
    return union_all(published)
