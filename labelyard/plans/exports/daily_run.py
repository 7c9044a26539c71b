"""Produce both daily exports from a single read of the source."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct

from labelyard import defaults
from labelyard.operators.annotations import SHAPE, TRACK
from labelyard.operators.jobs import is_accepted, project_jobs
from labelyard.operators.numbering import SLOT, number_slots, with_slots
from labelyard.plans.exports.quarantine import (
    build_validated_fill,
    write_quarantine,
    raise_on_faults,
)
from labelyard.sources import Source, Tables, held_source
from labelyard.storage import files
from labelyard.storage.csv_export import (
    ALL_LABELS_EXPORT,
    LABEL_COLUMNS,
    ROW_INDEX,
    CsvExport,
    validated_export,
)
from labelyard.storage.scratch import releasing_scratch
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_log = logging.getLogger(__name__)

_JOBS_SCHEMA = "job_id bigint, accepted boolean, reason string"
_LABELS_SCHEMA = f"accepted boolean, kind string, file_name string, class string, points string, {SLOT} bigint"


@dataclass(frozen=True)
class _Run:
    """Persisted state of one run: the jobs and labels it read and, once complete, its manifest."""

    store: Warehouse
    folder: str

    @classmethod
    def resume_or_start(
        cls, store: Warehouse, runs_dir: str, exports: list[CsvExport]
    ) -> "_Run":
        """Resume the latest run if its manifest or an export is incomplete, else start a new one."""
        run_number = len(files.list_names(store.spark, store.path(runs_dir)))
        outputs = [
            f"{runs_dir}/{run_number}/manifest",
            *[export.folder for export in exports],
        ]
        if run_number == 0 or all(map(store.is_complete, outputs)):
            run_number += 1
        return cls(store, f"{runs_dir}/{run_number}")

    @property
    def has_read_source(self) -> bool:
        return self.store.is_complete(f"{self.folder}/labels")

    @property
    def jobs(self) -> DataFrame:
        return self.store.read(f"{self.folder}/jobs", _JOBS_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        return self.store.read(f"{self.folder}/labels", _LABELS_SCHEMA)

    @releasing_scratch()
    def read_source(
        self, tables: Tables, project_ids: Sequence[int], strict: bool
    ) -> None:
        """Store the projects' jobs and labels, each with an `accepted` flag."""
        jobs = project_jobs(tables, project_ids).withColumn("accepted", is_accepted())
        fill = build_validated_fill(tables, jobs, "accepted", strict=strict)
        self.store.replace(f"{self.folder}/jobs", fill.verdicts())
        labels = fill.labels().select("accepted", "kind", *LABEL_COLUMNS)
        # Sort accepted labels first in each partition so the same slots can index both exports.
        labels_with_slots = with_slots(labels.sortWithinPartitions(desc("accepted")))
        self.store.replace(f"{self.folder}/labels", labels_with_slots)

    def finish_export(self, export: CsvExport, predicate: Column) -> None:
        """Write `export` unless the warehouse's copy is complete and comes from this run."""
        spark = self.store.spark
        marker_path = self.store.path(f"{export.folder}/_RUN")
        if (
            self.store.is_complete(export.folder)
            and files.read_text_file(spark, marker_path) == self.folder
        ):
            _log.info(
                "Keeping %s, which %s has already written", export.folder, self.folder
            )
            export.register(self.store)
            return
        write_quarantine(
            self.store, export.name, self.jobs.filter(predicate).dropna(subset="reason")
        )
        export.publish(
            self.store, number_slots(self.labels.filter(predicate), ROW_INDEX)
        )
        files.write_text_file(spark, marker_path, self.folder)

    def write_manifest(self, predicates: dict[str, Column]) -> DataFrame:
        """Write and return the job and row counts for each export."""
        kind = col("kind")
        count_conditions = {
            "n_jobs": kind.isNull(),
            "n_quarantined": col("reason").isNotNull(),
            "n_shape_rows": kind == SHAPE,
            "n_track_rows": kind == TRACK,
        }
        entries = [
            struct(
                lit(name).alias("export_name"),
                *[
                    count_if(predicate & condition).alias(column)
                    for column, condition in count_conditions.items()
                ],
            )
            for name, predicate in predicates.items()
        ]
        jobs_and_labels = self.jobs.unionByName(self.labels, allowMissingColumns=True)
        manifest = jobs_and_labels.agg(array(*entries).alias("entries")).select(
            inline("entries")
        )
        return self.store.replace(f"{self.folder}/manifest", manifest)


def daily_export_run(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    project_ids: Sequence[int] = defaults.PROJECT_IDS,
    strict: bool = False,
) -> DataFrame:
    """Produce `export_validated` and `export_all` together, and return a manifest of both.

    The labels are computed once and checkpointed under `runs/`, so the exports stay consistent even
    if the run is interrupted and the source changes before it resumes. A resumed run writes only
    the missing outputs. The manifest is written last; after that, calling the job starts a new run.
    With `strict`, an invalid annotation job fails both initial and resumed runs.
    """
    exports = {"validated": validated_export(run_date), "all": ALL_LABELS_EXPORT}
    predicates = {"validated": col("accepted"), "all": lit(True)}
    runs_dir = f"runs/{run_date:%Y%m%d}/projects_{'_'.join(map(str, sorted(set(project_ids))))}"

    run = _Run.resume_or_start(
        open_warehouse(spark, warehouse), runs_dir, list(exports.values())
    )
    if not run.has_read_source:
        with held_source(spark, source) as tables:
            run.read_source(tables, project_ids, strict)
    elif strict:
        raise_on_faults(run.jobs.dropna(subset="reason"))
    for name, export in exports.items():
        run.finish_export(export, predicates[name])
    return run.write_manifest(predicates)
