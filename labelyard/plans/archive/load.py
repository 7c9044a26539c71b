"""Load the raw text of archived exports into a typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelyard.operators.export_lines import find_malformed_lines, parse_valid_records
from labelyard.sources import Source, open_source
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_LINE_KEY = ["line_id", "export_file"]


def _append_new_lines(
    store: Warehouse, name: str, lines: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    if store.has(name):
        incoming_files = lines.select("export_file").distinct()
        existing_lines = store.read(name, lines.schema).join(
            incoming_files, "export_file", "left_semi"
        )
        lines = lines.join(existing_lines, _LINE_KEY, "left_anti")
    return store.append(name, lines, partition_by)


def warehouse_load(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Load archived CSV exports into the `archived_labels` table and return it.

    The table is partitioned by export date, which is null for files without a date in their name.
    Headers are skipped, and malformed lines go to `quarantine/archived_lines` with their raw text.
    Lines whose file name and line_id are already stored are skipped, so reloading a file is
    idempotent. A replaced file has new ids, so it is loaded in full alongside the old version.
    """
    lines = open_source(spark, source).export_lines
    store = open_warehouse(spark, warehouse)
    _append_new_lines(store, "quarantine/archived_lines", find_malformed_lines(lines))
    archived_labels = _append_new_lines(
        store, "archived_labels", parse_valid_records(lines), ["export_date"]
    )
    store.register_parquet("archived_labels", archived_labels.schema, ["export_date"])
    return archived_labels
