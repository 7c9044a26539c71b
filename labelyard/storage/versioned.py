"""A merge-on-read Parquet table that is updated by key without rewriting unchanged rows."""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from labelyard.operators.relations import empty_table
from labelyard.storage import files
from labelyard.storage.warehouse import Warehouse, sql_name

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(full|delta|keys)")

# Maximum number of key ranges that a read pushes down to the Parquet scan.
_MAX_KEY_RANGES = 32


def _compute_key_ranges(keys: DataFrame, key: str) -> list[tuple]:
    """Return up to `_MAX_KEY_RANGES` inclusive ranges that tightly cover the values of `key`."""
    values = keys.select(key).distinct()
    if len(sample := values.take(_MAX_KEY_RANGES + 1)) <= _MAX_KEY_RANGES:
        return [(value, value) for (value,) in sample]
    ranges = values.repartitionByRange(_MAX_KEY_RANGES, key).groupBy(
        spark_partition_id()
    )
    return [row[1:] for row in ranges.agg(F.min(key), F.max(key)).collect()]


class VersionedTable:
    """A warehouse table stored as versioned Parquet folders.

    A *full* version is a snapshot of the whole table. A *delta* appends rows and, in a table with
    `keys`, includes a folder of tombstones: keys whose earlier rows are deleted. A version becomes
    visible only once its rows are committed, so an interrupted write never exposes a partial update,
    and rewriting a version overwrites it. After `max_deltas` deltas the next write is compacted into
    a full version, which keeps reads cheap. Folders older than the latest full version are no longer
    read and may be expired.

    Rows are stored sorted by the `sorted_by` column, if given, so that `read_matching` can skip
    non-matching files and pages. `compression` overrides the session's codec.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        max_deltas: int = 64,
        sorted_by: str | None = None,
        compression: str | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self.sorted_by = sorted_by
        self.compression = compression
        self._removals: dict[str, Callable[[], object]] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if the table was never written."""
        return max(self._chain(None), default=None)

    def next_version(self) -> int:
        """Return the version number after `latest_version`, or 0 if the table was never written."""
        return max(self._chain(None), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Return the table as of `version` (default: latest). It is empty before the first write."""
        return self.read_narrowed(lambda df: df, version)

    def read_matching(
        self, lookup_keys: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows whose `sorted_by` value appears in `lookup_keys`."""
        key = self.sorted_by
        if not self._chain(version):
            return self.read(version)
        predicates = [
            col(key).between(*bounds)
            for bounds in _compute_key_ranges(lookup_keys, key)
        ]
        in_any_range = reduce(operator.or_, predicates, lit(False))
        candidates = self.read_narrowed(lambda df: df.filter(in_any_range), version)
        return candidates.join(lookup_keys.select(key), key, "left_semi").select(
            *self.columns
        )

    def read_narrowed(
        self, key_filter: Callable[[DataFrame], DataFrame], version: int | None = None
    ) -> DataFrame:
        """Like `read`, but first filter the data and tombstone files by key with `key_filter`."""
        spark, (row_folders, key_folders) = self.warehouse.spark, self._folders(version)
        if not row_folders:
            return empty_table(spark, self.schema)
        reader = spark.read.schema(f"{self.schema}, _version bigint")
        df = key_filter(reader.parquet(*map(self._path, row_folders)))
        if not key_folders:
            return df.select(*self.columns)
        tombstones = key_filter(reader.parquet(*map(self._path, key_folders)))
        return spark.sql(self._query("{rows}", "{keys}"), rows=df, keys=tombstones)

    def sql(self, version: int | None = None) -> str:
        """Return a SQL query equivalent to `read`, suitable for defining a catalog view."""

        def build_relation(folders: list[str]) -> str:
            pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            return f"parquet.{sql_name(self._path(pattern))}"

        return self._query(
            *[build_relation(folders) for folders in self._folders(version) if folders]
        )

    def write_full(self, version: int, df: DataFrame) -> None:
        """Write `df` as a full snapshot of the table."""
        self._store(version, "full", df.select(*self.columns))

    def write_delta(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Append `df`. In a keyed table, it replaces all existing rows that match `keys`."""
        previous_versions = self._chain(version - 1)
        df = df.select(*self.columns)
        if not previous_versions:
            self.write_full(version, df)
        elif len(previous_versions) > self.max_deltas:
            unchanged_rows = self.read(version - 1)
            if self.keys:
                unchanged_rows = unchanged_rows.join(keys, self.keys, "left_anti")
            self.write_full(version, unchanged_rows.unionByName(df))
        else:
            if self.keys:
                self._store(version, "keys", keys.select(*self.keys))
            self._store(version, "delta", df)

    def expire(self, keep: int = 8) -> list[str]:
        """Delete folders created by this instance that the last `keep` versions don't need.

        Returns the paths of superseded folders from earlier runs. Those are not deleted and are
        left to the warehouse's retention policy.
        """
        oldest_needed = min(self._chain(self.next_version() - max(keep, 1)), default=0)
        stale_paths = []
        for folder in files.list_names(
            self.warehouse.spark, self.warehouse.path(self.name)
        ):
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(folder)) and int(
                match[1]
            ) < oldest_needed:
                if folder in self._removals:
                    self._removals.pop(folder)()
                else:
                    stale_paths.append(self._path(folder))
        return stale_paths

    def _store(self, version: int, folder_type: str, df: DataFrame) -> None:
        folder = f"{version:010d}-{folder_type}"
        if self.sorted_by:
            if folder_type == "full":
                # Salt with a row hash so that a skewed value can span several range partitions.
                df = df.repartitionByRange(self.sorted_by, xxhash64(*self.columns))
            df = df.sortWithinPartitions(self.sorted_by)
        if cleanup := files.try_create_folder(self.warehouse.spark, self._path(folder)):
            self._removals[folder] = cleanup
        versioned_rows = df.withColumn("_version", lit(version).cast("bigint"))
        self.warehouse.replace(
            f"{self.name}/{folder}", versioned_rows, (), self.compression
        )

    def _path(self, folder: str) -> str:
        return self.warehouse.path(f"{self.name}/{folder}")

    def _query(self, rows: str, keys: str | None = None) -> str:
        """Return SQL that selects from `rows`, excluding those with a later tombstone in `keys`."""
        query = (
            f"SELECT {', '.join(map(sql_name, self.columns))} FROM {rows} AS earlier"
        )
        if keys is None:
            return query
        key_conditions = [
            f"later.{key} = earlier.{key}" for key in map(sql_name, self.keys)
        ]
        is_deleted = " AND ".join(
            [*key_conditions, "later._version > earlier._version"]
        )
        return f"{query} LEFT ANTI JOIN {keys} AS later ON {is_deleted}"

    def _folders(self, version: int | None) -> tuple[list[str], list[str]]:
        """Return the data folders and the tombstone folders that make up `version`."""
        chain = self._chain(version)
        delta_versions = list(chain)[1:] if self.keys else []
        return list(chain.values()), [
            f"{number:010d}-keys" for number in delta_versions
        ]

    def _chain(self, version: int | None) -> dict[int, str]:
        """Map version numbers to committed data folders, from the base full version up to `version`."""
        chain = {}
        folders = files.list_names(self.warehouse.spark, self.warehouse.path(self.name))
        for folder in reversed(folders):
            match = _VERSION_FOLDER_PATTERN.fullmatch(folder)
            if (
                not match
                or match[2] == "keys"
                or (version is not None and int(match[1]) > version)
            ):
                continue
            if self.warehouse.is_complete(f"{self.name}/{folder}"):
                chain[int(match[1])] = folder
                if match[2] == "full":
                    break
        return dict(sorted(chain.items()))
