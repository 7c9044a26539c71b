"""Incremental refresh of the corrected label table from the annotation database's write log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from labelyard import defaults
from labelyard.operators import write_log
from labelyard.operators.corrected_fill import (
    LABEL_TABLE_SCHEMA,
    label_table,
    scale_partitions_for,
)
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.narrowing import LabelScope
from labelyard.operators.relations import empty_table
from labelyard.operators.words import with_word_index
from labelyard.sources import Source, Tables, open_source
from labelyard.storage.scratch import materialize, releasing_scratch
from labelyard.storage.versioned import VersionedTable
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_CHANGES_SCHEMA = f"refresh_no int, change string, {LABEL_TABLE_SCHEMA}"

# Upsert key: a refresh replaces all rows of a shape or track on one frame together.
_KEYS = ["job_id", "kind", "source_id", "frame"]


def _diff_labels(new_labels: DataFrame, old_labels: DataFrame) -> DataFrame:
    """Return the distinct rows of every changed key, with their n_before and n_after counts."""
    combined = new_labels.withColumn("is_new", lit(True)).union(
        old_labels.withColumn("is_new", lit(False))
    )
    # A track's rows on adjacent frames are nearly identical, so they compress well when co-located.
    partitioned = with_word_index(combined).repartition("source_id", "word")
    row_counts = partitioned.groupBy("word", *new_labels.columns).agg(
        count_if(~col("is_new")).alias("n_before"), count_if("is_new").alias("n_after")
    )
    key_changed = expr("max(n_before != n_after)").over(
        Window.partitionBy("word", *_KEYS)
    )
    return (
        row_counts.withColumn("differs", key_changed)
        .filter("differs")
        .drop("word", "differs")
    )


class RefreshedLabels:
    """A versioned label table, with the change log and write overlay behind each version.

    Version n of the labels is written last and commits refresh n. The other tables are only read
    at a committed version, so an interrupted refresh has no visible effect and is retried.
    """

    def __init__(self, tables: Tables, store: Warehouse):
        def open_table(
            name: str, schema: str, keys: Sequence[str] = (), **options
        ) -> VersionedTable:
            return VersionedTable(
                store, f"current_labels/{name}", schema, keys, **options
            )

        self.tables, self.store = tables, store
        self.labels = open_table("rows", LABEL_TABLE_SCHEMA, _KEYS, compression="zstd")
        self.changes = open_table("changes", _CHANGES_SCHEMA)
        self.overlay = open_table(
            "overlay", write_log.OVERLAY_SCHEMA, write_log.OVERLAY_KEYS
        )
        self.reached = open_table("reached", "micros bigint")

    @releasing_scratch()
    def start(self) -> None:
        """Build version 0 of the labels from the source tables if no version exists yet."""
        if self.labels.latest_version() is None:
            self.changes.write_full(0, empty_table(self.store.spark, _CHANGES_SCHEMA))
            with scale_partitions_for(self.tables):
                self.labels.write_full(0, label_table(self.tables))
        self._show()

    @releasing_scratch()
    def refresh(self, as_of: datetime | None) -> None:
        """Apply transactions committed up to `as_of` (all if None). Never rolls the table back."""
        commits = self.tables.read("write_commits")
        current_version = self.labels.latest_version()
        if as_of is not None:
            commits = commits.filter(col("committed_at") <= lit(as_of))
        watermark = commits.select(
            zeroifnull(unix_micros(F.max("committed_at"))).alias("micros")
        )
        watermark_micros = watermark.first().micros
        prev_watermark = self.reached.read(current_version).first()
        if prev_watermark and watermark_micros < prev_watermark.micros:
            return

        prev_overlay = self.overlay.read(current_version)
        overlay = write_log.build_overlay_as_of(
            self.tables, timestamp_micros(lit(watermark_micros))
        )
        overlay = materialize(overlay, "overlay")
        new_writes = materialize(
            overlay.join(prev_overlay, "write_id", "left_anti"), "new-writes"
        )
        if (
            prev_watermark
            and watermark_micros == prev_watermark.micros
            and new_writes.isEmpty()
        ):
            return
        scope = write_log.get_affected_label_scope(
            self.tables, prev_overlay, new_writes
        )
        new_labels = self._labels_in(scope, overlay)
        old_labels = self.labels.read_narrowed(scope.labels)
        with scale_partitions_for(self.tables):
            diff = materialize(_diff_labels(new_labels, old_labels), "changes")

        change_type = expr("if(n_after > n_before, 'added', 'removed')")
        changes = diff.filter("n_before != n_after").withColumn("change", change_type)
        upserts = diff.withColumn(
            "copy", expr("explode(array_repeat(0, int(n_after)))")
        )
        self.changes.write_delta(
            current_version + 1,
            changes.withColumn("refresh_no", lit(current_version + 1)),
        )
        self.overlay.write_delta(current_version + 1, new_writes, keys=new_writes)
        self.reached.write_full(current_version + 1, watermark)
        self.labels.write_delta(
            current_version + 1, upserts, keys=diff.filter("n_before > 0")
        )
        self._show()

    def _labels_in(self, scope: LabelScope, overlay: DataFrame) -> DataFrame:
        """Recompute the labels in `scope`, pruning the tables before and after the overlay join."""
        updated_tables = scope.around(
            write_log.apply_overlay(scope.around(self.tables), overlay)
        )
        job_ids = (
            updated_tables.shapes.select("job_id")
            .union(updated_tables.tracks.select("job_id"))
            .distinct()
        )
        affected_jobs = jobs_with_task(updated_tables).join(
            job_ids, "job_id", "left_semi"
        )
        return scope.labels(label_table(updated_tables, affected_jobs))

    def _show(self) -> None:
        self.store.register_view(
            "label_changes", self.changes.sql(self.labels.latest_version())
        )
        self.store.register_view("current_labels", self.labels.sql())


def label_table_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    refresh_to: Sequence[datetime | None] = defaults.REFRESH_TIMESTAMPS,
) -> DataFrame:
    """Incrementally refresh the `current_labels` table from the database write log.

    One refresh runs per timestamp in `refresh_to`, in order; None means the latest commit. Only
    shapes and tracks that a write can affect are recomputed, and only changed labels are
    rewritten. Returns `label_changes`: the rows `added` or `removed` by each refresh so far.
    """
    table = RefreshedLabels(
        open_source(spark, source), open_warehouse(spark, warehouse)
    )
    table.start()
    for as_of in refresh_to:
        table.refresh(as_of)
    return table.changes.read(table.labels.latest_version())
