"""The CSV layouts of the label exports and the external tables over them."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from labelyard.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

LABEL_COLUMNS = ("file_name", "class", "points")
ROW_INDEX = "row_index"

# Minimal quoting with doubled inner quotes. Spaces and backslashes are ordinary characters.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_SCHEMA = f"{ROW_INDEX} bigint, file_name string, class string, points string"

# Fields may contain line breaks, so the files are not splittable. This limit keeps each file small.
_RECORDS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvExport:
    """An export: a folder of CSV part files with a leading row index, exposed as an external table.

    A dated export is one partition of its table, and each part file has a header with an unnamed
    index column. An undated export has no header and backs an entire unpartitioned table.
    """

    stem: str
    table: str
    run_date: date | None = None

    @property
    def name(self) -> str:
        """The export's name, such as `validated_20240131`."""
        return f"{self.stem}_{self.run_date:%Y%m%d}" if self.run_date else self.stem

    @property
    def folder(self) -> str:
        """The export's folder, relative to the warehouse root."""
        return f"{self.name}.csv"

    @property
    def _options(self) -> dict[str, str]:
        return {**_CSV_OPTIONS, "header": "true" if self.run_date else "false"}

    def publish(self, warehouse: Warehouse, indexed_labels: DataFrame) -> None:
        """Stage `indexed_labels` alongside any previous export, then swap them in and register them."""
        records = indexed_labels.select(col(ROW_INDEX).alias(""), *LABEL_COLUMNS)
        options = {
            **self._options,
            "emptyValue": "",
            "maxRecordsPerFile": _RECORDS_PER_FILE,
        }
        with warehouse.switching(self.folder) as folder:
            records.write.mode("overwrite").options(**options).csv(folder)
        _log.info("Wrote %s", warehouse.path(self.folder))
        self.register(warehouse)

    def register(self, warehouse: Warehouse) -> None:
        """Create the table if it doesn't exist and point it, or its date partition, at this export."""
        options = {**self._options, "multiLine": "true"}
        if self.run_date is None:
            warehouse.register(self.table, self.folder, _EXPORT_SCHEMA, "csv", options)
            return
        schema = f"{_EXPORT_SCHEMA}, run_date date"
        location = f"catalog/{self.table}"
        warehouse.register(
            self.table, location, schema, "csv", options, partition_by=["run_date"]
        )
        warehouse.add_partition(self.table, "run_date", self.run_date, self.folder)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read this export's labels from its table. Empty strings are read as null."""
        df = warehouse.spark.table(warehouse.table_name(self.table))
        if self.run_date:
            df = df.filter(col("run_date") == lit(self.run_date))
        return df.select(*LABEL_COLUMNS)


def validated_export(run_date: date) -> CsvExport:
    """Return the daily export of accepted labels: `validated_YYYYMMDD.csv`, in the `labels` table."""
    return CsvExport("validated", "labels", run_date)


def corrected_export(run_date: date) -> CsvExport:
    """Return the daily export of accepted labels with corrected tracks, in `corrected_labels`."""
    return CsvExport("corrected", "corrected_labels", run_date)


ALL_LABELS_EXPORT = CsvExport("all_labels", "unvalid")
