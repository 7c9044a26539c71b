"""Snapshot the annotation tables to the warehouse to reduce database load from downstream jobs."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_if, isnull, lit, xxhash64

from labelyard import defaults
from labelyard.errors import InvalidRequest, SourceKeptChanging
from labelyard.operators.relations import union_all
from labelyard.sources import Database, FolderTables, Source, Tables, open_source
from labelyard.sources.database import pinned
from labelyard.sources.folder import COMPLETE, COPYING, STATUS_FILE
from labelyard.sources.schemas import ANNOTATION_SCHEMAS
from labelyard.storage import files
from labelyard.storage.warehouse import Destination, Warehouse, open_warehouse

_log = logging.getLogger(__name__)

# Copy tables concurrently, since most are too small to saturate a cluster on their own.
_MAX_CONCURRENT_TABLES = 4


class _Snapshot:
    """A `snapshots/YYYYMMDD` directory. Once complete, it can be used as the source of any job."""

    def __init__(self, store: Warehouse, run_date: date):
        self.store = store
        self.name = f"snapshots/{run_date:%Y%m%d}"

    def _set_status(self, status: str) -> None:
        files.write_text_file(
            self.store.spark, self.store.path(f"{self.name}/{STATUS_FILE}"), status
        )

    def copy(self, tables: Tables, table_names: Iterable[str]) -> None:
        """Copy the given tables. The snapshot is rejected as a source until `finish` is called."""

        @inheritable_thread_target(self.store.spark)
        def copy_table(table: str) -> None:
            self.store.replace(f"{self.name}/{table}.parquet", tables.read(table))

        if isinstance(tables, FolderTables) and tables.lies_at(
            self.store.path(self.name)
        ):
            raise InvalidRequest(
                "A snapshot can't be the source of its own replacement."
            )
        self._set_status(COPYING)
        with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
            list(pool.map(copy_table, table_names))

    def read(self, table: str) -> DataFrame:
        return self.store.read(
            f"{self.name}/{table}.parquet", ANNOTATION_SCHEMAS[table]
        )

    def finish(self) -> DataFrame:
        """Mark the snapshot as complete and return summary statistics for each copied table."""
        self._set_status(COMPLETE)
        return union_all(
            self.read(table).agg(
                lit(table).alias("table_name"),
                count("*").alias("n_rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                sum(count_if(isnull(column)) for column in schema.names).alias(
                    "n_nulls"
                ),
            )
            for table, schema in ANNOTATION_SCHEMAS.items()
        )


def _compute_fingerprints(read_table: Callable[[str], DataFrame]) -> set[Row]:
    """Return each table's row count and an order-independent checksum."""

    def compute_fingerprint(table: str) -> DataFrame:
        columns = ANNOTATION_SCHEMAS[table].names
        row_hash = xxhash64(*columns, *map(isnull, columns))
        return read_table(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            bit_xor(row_hash).alias("checksum"),
        )

    return set(union_all(map(compute_fingerprint, ANNOTATION_SCHEMAS)).collect())


def source_snapshot(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Copy the ten annotation tables, values unchanged, to `snapshots/YYYYMMDD`.

    A missing column or wrong type fails schema validation before anything is written. Rerunning a
    date overwrites all ten tables. Returns the row count, id range and null count of each copied
    table.
    """
    tables = open_source(spark, source)
    tables.check_schemas(*ANNOTATION_SCHEMAS)
    snapshot = _Snapshot(open_warehouse(spark, warehouse), run_date)
    snapshot.copy(tables, ANNOTATION_SCHEMAS)
    return snapshot.finish()


def database_live_extract(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    run_date: date = defaults.RUN_DATE,
    max_attempts: int = 5,
) -> DataFrame:
    """Take a consistent, point-in-time `source_snapshot` despite concurrent writes by annotators.

    On PostgreSQL, all connections read one exported snapshot, so a single copy is enough. Any other
    source is reread after the copy and changed tables are recopied until a full verification pass
    finds all ten unchanged. The copy then reflects the state at the start of that pass, unless a
    row was changed and reverted in between. After `max_attempts` unsuccessful attempts, the job
    raises `SourceKeptChanging` and leaves the snapshot marked as incomplete.
    """
    if isinstance(source, Database) and source.can_pin:
        with pinned(spark, source) as pinned_source:
            return source_snapshot(spark, pinned_source, warehouse, run_date)

    tables = open_source(spark, source)
    tables.check_schemas(*ANNOTATION_SCHEMAS)
    snapshot = _Snapshot(open_warehouse(spark, warehouse), run_date)
    stale_tables = list(ANNOTATION_SCHEMAS)
    for _ in range(max_attempts):
        snapshot.copy(tables, stale_tables)
        mismatches = _compute_fingerprints(tables.read) - _compute_fingerprints(
            snapshot.read
        )
        stale_tables = sorted(row.table_name for row in mismatches)
        if not stale_tables:
            return snapshot.finish()
        _log.warning("Changed while being copied: %s", ", ".join(stale_tables))
    raise SourceKeptChanging(
        f"Still changing after {max_attempts} copies: {', '.join(stale_tables)}"
    )
