"""Source tables read in parallel over JDBC, partitioned into id ranges of similar row counts."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, ShortType, StructType

from labelyard.errors import InvalidRequest
from labelyard.sources.schemas import SCHEMAS
from labelyard.sources.tables import Tables

# Lossless casts, as (stored type, declared type) pairs.
_WIDENING_CASTS = {
    (ShortType(), IntegerType()),
    (ShortType(), LongType()),
    (IntegerType(), LongType()),
}

# Number of buckets per id histogram query.
_HISTOGRAM_BUCKETS = 4096


@dataclass(frozen=True)
class Database:
    """Connection settings and load limits for the annotation database.

    Attributes:
        url: JDBC URL.
        properties: JDBC properties such as `user` and `password`.
        schema: database schema that holds the tables; None for the connection's default.
        max_connections: maximum number of concurrent connections per table read.
        rows_per_query: target number of rows per range query.
        snapshot_id: an exported PostgreSQL snapshot that every connection reads; see `pinned`.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = "public"
    max_connections: int = 16
    rows_per_query: int = 2_000_000
    snapshot_id: str | None = None

    def __post_init__(self):
        if self.snapshot_id is not None and not re.fullmatch(
            r"[0-9A-Fa-f-]+", self.snapshot_id
        ):
            raise InvalidRequest(f"Not a snapshot id: {self.snapshot_id!r}")

    @property
    def can_pin(self) -> bool:
        """Whether the database supports sharing a snapshot across connections."""
        return self.url.startswith("jdbc:postgresql:")

    def reader_properties(self) -> dict[str, str]:
        """Return the properties for Spark's JDBC reader."""
        properties = {"fetchsize": "10000", **self.properties}
        if self.snapshot_id:
            properties["sessionInitStatement"] = (
                "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY; "
                f"SET TRANSACTION SNAPSHOT '{self.snapshot_id}'"
            )
        return properties


def _connect(spark: SparkSession, database: Database):
    jvm = spark._jvm
    properties = jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    return jvm.org.postgresql.Driver().connect(database.url, properties)


@contextmanager
def pinned(spark: SparkSession, database: Database) -> Iterator[Database]:
    """Pin all reads inside the block to a snapshot of a PostgreSQL database's current state.

    One read-only transaction exports its snapshot and stays open. Every connection made through the
    yielded `Database` imports that snapshot, including on task retries. Writers are not blocked.
    """
    connection = _connect(spark, database)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.execute("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY")
        result_set = statement.executeQuery("SELECT pg_export_snapshot()")
        result_set.next()
        yield replace(database, snapshot_id=result_set.getString(1))
    finally:
        connection.close()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class DatabaseTables(Tables):
    """The tables of a live database, read with predicate pushdown and column pruning."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__(spark)
        self.database = database

    def read(self, table: str) -> DataFrame:
        self.check_schemas(table)
        df = self._widened(table, self._range_predicates(table))
        return df.select(*SCHEMAS[table].names).coalesce(self.database.max_connections)

    def stored_schema(self, table: str) -> StructType:
        return self._widened(table).schema

    def _address(self, table: str) -> str:
        return ".".join(
            _quote_identifier(part) for part in (self.database.schema, table) if part
        )

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = self.database.reader_properties()
        return self.spark.read.jdbc(
            self.database.url, relation, predicates=predicates, properties=properties
        )

    def _widened(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        df = self._load(self._address(table), predicates)
        stored_types = {column.name: column.dataType for column in df.schema}
        return df.withColumns(
            {
                column.name: col(column.name).cast(column.dataType)
                for column in SCHEMAS[table]
                if (stored_types.get(column.name), column.dataType) in _WIDENING_CASTS
            }
        )

    def _range_predicates(self, table: str) -> list[str] | None:
        """Build id range predicates balanced by row count, as id gaps would skew equal-width ranges."""
        key = _quote_identifier(SCHEMAS[table].names[0])
        bounds, row_count = [], 0
        for bucket in self._id_buckets(self._address(table), key):
            if row_count and row_count + bucket.n_rows > self.database.rows_per_query:
                bounds.append(bucket.low)
                row_count = 0
            row_count += bucket.n_rows
        if not bounds:
            return None
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        return [f"{key} < {bounds[0]}", *inner_ranges, f"{key} >= {bounds[-1]}"]

    def _id_buckets(
        self, qualified_name: str, key: str, parent: Row | None = None
    ) -> Iterator[Row]:
        """Yield ascending id ranges with their row counts, recursively splitting oversized ones."""
        from_clause = qualified_name
        if parent:
            width = (parent.high - parent.low) // _HISTOGRAM_BUCKETS + 1
            from_clause = (
                f"(SELECT {key}, {key} / {width} AS bucket FROM {qualified_name}"
                f" WHERE {key} BETWEEN {parent.low} AND {parent.high}) ids GROUP BY bucket"
            )
        histogram = self._load(
            f'(SELECT MIN({key}) AS "low", MAX({key}) AS "high", COUNT(*) AS "n_rows"'
            f" FROM {from_clause}) histogram"
        )
        for bucket in sorted(histogram.collect()):
            if (
                bucket.n_rows > self.database.rows_per_query
                and bucket.low < bucket.high
            ):
                yield from self._id_buckets(qualified_name, key, bucket)
            else:
                yield bucket
