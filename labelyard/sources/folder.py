"""Source tables stored as `<table>.parquet` files or folders."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelyard.errors import IncompleteSnapshot
from labelyard.sources.export_files import read_export_lines
from labelyard.sources.schemas import SCHEMAS
from labelyard.sources.tables import Tables
from labelyard.storage import files

# Marker file in which a snapshot job records the status of its copy.
STATUS_FILE = "_STATUS"
COPYING, COMPLETE = "copying", "complete"


class FolderTables(Tables):
    """A folder with one Parquet file, or one folder of Parquet files, per table.

    The folder may contain the raw CSV exports instead of the `warehouse_lines` table.

    A table with a missing column raises `SchemaMismatch`. Otherwise Spark would read the column as
    nulls, and a job could overwrite a valid output with an empty one.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        super().__init__(spark)
        self.folder = os.fspath(folder).rstrip("/")
        if files.read_text_file(spark, f"{self.folder}/{STATUS_FILE}") not in (
            None,
            COMPLETE,
        ):
            raise IncompleteSnapshot(f"The snapshot in {self.folder} was not finished.")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def lies_at(self, folder: str) -> bool:
        """Return whether `folder` resolves to the same fully qualified path as this source."""
        return files.qualify_path(self.spark, folder) == files.qualify_path(
            self.spark, self.folder
        )

    def read(self, table: str) -> DataFrame:
        if table == "warehouse_lines" and not files.exists(
            self.spark, self._path(table)
        ):
            return read_export_lines(self.spark, self.folder)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
        self._check_columns(table)
        return df

    def _check_columns(self, table: str) -> None:
        stored_columns = files.read_parquet_columns(self.spark, self._path(table))
        if stored_columns is not None and not set(SCHEMAS[table].names) <= set(
            stored_columns
        ):
            self.check_schemas(table)

    def stored_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(self._path(table)).schema

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Return `table` as a streaming DataFrame that picks up new files in its folder."""
        self._check_columns(table)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(self.spark, self._path(table)):
            # The file stream source requires a folder or a glob, so match a single file with a glob.
            return reader.parquet(f"{self.folder}/{{{table}}}.parquet")
        return reader.parquet(self._path(table))
