"""Warehouse directory for job outputs and the catalog tables registered over them."""

import hashlib
import logging
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelyard.storage import files
from labelyard.storage.scratch import make_scratch_folder

_log = logging.getLogger(__name__)

# Partitioned writes whose input is within these limits are rebalanced to avoid small files.
_SMALL_INPUT_FILES = 64
_SMALL_INPUT_BYTES = 128 * 2**20


def sql_text(value: object) -> str:
    """Return `value` as a Spark SQL string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Return `name` as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A root directory with one subdirectory per output.

    Tables are registered in the catalog database `database`. Its default name is derived from the
    root path, so tables never collide across warehouses or shadow the session's existing tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike, database: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, os.fspath(root))
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"labelyard_{digest[:12]}"

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.root}/{name}"

    def table_name(self, table: str) -> str:
        """Return the qualified catalog name of a table in this warehouse."""
        return f"{sql_name(self.database)}.{sql_name(table)}"

    def has(self, name: str) -> bool:
        """Return whether the output `name` exists, even if partially written."""
        return files.exists(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the output `name` was fully written."""
        return files.is_complete(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet output `name`."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    @contextmanager
    def switching(self, name: str) -> Iterator[str]:
        """Yield the path to overwrite with a new version of the output `name`.

        An existing complete version stays in place until the block exits. The two versions are
        then swapped, leaving the previous one under `_previous/`.
        """
        spark = self.spark
        current_path = self.path(name)
        staging_path = self.path(f"_previous/{name}")
        temp_path = f"{staging_path}.aside"
        if files.exists(spark, temp_path):
            # Recover from an earlier run that was interrupted mid-swap.
            files.rename(
                spark, temp_path, staging_path if self.has(name) else current_path
            )
        if not (self.is_complete(name) or files.is_file(spark, current_path)):
            yield current_path
            return
        yield staging_path
        for old_path, new_path in (
            (current_path, temp_path),
            (staging_path, current_path),
            (temp_path, staging_path),
        ):
            files.rename(spark, old_path, new_path)
        spark.catalog.refreshByPath(current_path)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite the Parquet output `name` with `df` and return the stored data."""
        return self._write(name, df, partition_by, "overwrite", compression)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `replace`, but also register the output as a catalog table of the same name."""
        stored_df = self.replace(name, df, partition_by)
        self.register_parquet(name, stored_df.schema, partition_by)
        return stored_df

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the Parquet output `name` and return its full contents."""
        return self._write(name, df, partition_by, "append")

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        mode: str,
        compression: str | None = None,
    ) -> DataFrame:
        if partition_by and self._has_small_input(df):
            # Avoid one small file per task and partition. Large results aren't worth the shuffle.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        partition_columns = list(partition_by) or None
        writer.parquet(
            self.path(name), partitionBy=partition_columns, compression=compression
        )
        _log.info("Wrote %s", self.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def _has_small_input(self, df: DataFrame) -> bool:
        paths = df.inputFiles()
        if not 0 < len(paths) <= _SMALL_INPUT_FILES:
            return False
        return (
            sum(files.size(self.spark, unquote(path)) for path in paths)
            <= _SMALL_INPUT_BYTES
        )

    def register(
        self,
        table: str,
        name: str,
        schema_ddl: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Create an external table over the output `name` if absent; return its qualified name."""
        qualified_name = self.table_name(table)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_ddl}) USING {file_format}"
        ]
        if options:
            options_sql = ", ".join(
                f"{key} {sql_text(value)}" for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({options_sql})")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        clauses.append(f"LOCATION {sql_text(self.path(name))}")

        files.make_folder(self.spark, self.path(name))
        self.define(table, " ".join(clauses))
        return qualified_name

    def define(self, table: str, *statements: str) -> None:
        """Run the DDL `statements` that create or alter `table`, then refresh it."""
        self._create_database()
        for statement in statements:
            self.spark.sql(statement)
        self.spark.catalog.refreshTable(self.table_name(table))

    @property
    def has_hive_catalog(self) -> bool:
        """Whether the session catalog is backed by a Hive metastore."""
        return self.spark.conf.get("spark.sql.catalogImplementation") == "hive"

    def register_parquet(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register the Parquet output `name` as a table of that name and sync its partitions."""
        qualified_name = self.register(
            name, name, schema.toDDL(), partition_by=partition_by
        )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")

    def add_partition(self, table: str, column: str, value: object, name: str) -> None:
        """Register the output `name` as the `column=value` partition of `table`."""
        self.spark.sql(
            f"ALTER TABLE {self.table_name(table)} ADD IF NOT EXISTS"
            f" PARTITION ({column} = {sql_text(value)}) LOCATION {sql_text(self.path(name))}"
        )

    def register_view(self, view: str, query: str) -> None:
        """Create or replace the catalog view `view` with `query` as its definition."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(view)} AS {query}")

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)} "
            f"LOCATION {sql_text(self.path('catalog'))}"
        )


Destination = Warehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, destination: Destination) -> Warehouse:
    """Return the warehouse at `destination`.

    Pass None for a dry run: the job writes all its outputs to a scratch warehouse that is deleted
    when the application exits.
    """
    if isinstance(destination, Warehouse):
        return destination
    if destination is None:
        return Warehouse(spark, make_scratch_folder(spark, "warehouse"))
    return Warehouse(spark, destination)
