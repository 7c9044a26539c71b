"""Reading folders and databases, and copying them to the warehouse."""

import re
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit, spark_partition_id

from labelyard import plans
from labelyard.errors import IncompleteSnapshot, SchemaMismatch, SourceKeptChanging
from labelyard.sources import Database, FolderTables, open_source
from labelyard.sources import database as jdbc
from labelyard.sources.schemas import ANNOTATION_SCHEMAS
from labelyard.storage.warehouse import Warehouse
from tests.comparison import run_reference_sql, get_query_plan, collect_row_counts
from tests.interruptions import stopped_at
from tests.sources import make_baseline_rows, write_source
from tests.steps import on_every_write

SNAPSHOT = "snapshots/20240528"

# Ids in three clusters that lie very far apart.
SCATTERED_IDS = [
    base + offset for base in (-(2**62), 100, 2**62) for offset in range(30)
]


@pytest.fixture(scope="module")
def rows():
    shapes = [(shape_id, 2, 1, 0, "1,2,3,4") for shape_id in SCATTERED_IDS]
    return make_baseline_rows() | {"engine_labeledshape": shapes}


def sql_value(value) -> str:
    if isinstance(value, datetime):
        value = f"{value.astimezone():%Y-%m-%d %H:%M:%S}"
    return "NULL" if value is None else repr(value)


@pytest.fixture(scope="module")
def database(spark, rows) -> Database:
    """An embedded database in the memory of Spark's own JVM, with a spare column in each table."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    for table, schema in ANNOTATION_SCHEMAS.items():
        types = {field.name: field.dataType.simpleString() for field in schema}
        if table == "engine_label":
            types["id"] = "int"
        columns = ", ".join(f'"{name}" {kind}' for name, kind in types.items())
        columns = columns.replace("string", "varchar(100)")
        statement.execute(f'CREATE TABLE "{table}" ({columns}, "spare" int)')
        for row in rows[table]:
            statement.execute(
                f'INSERT INTO "{table}" VALUES ({", ".join(map(sql_value, row))}, 0)'
            )
    connection.close()
    return Database(url, schema=None)


def test_snapshot_of_a_database_keeps_every_value(spark, database, rows, store):
    plans.database_live_extract(spark, database, store)
    copy = open_source(spark, store.path(SNAPSHOT))
    for table in ANNOTATION_SCHEMAS:
        assert collect_row_counts(copy.read(table)) == Counter(rows[table])


def test_an_export_runs_straight_from_a_database(spark, database):
    assert plans.export_validated(spark, database).count() == 2


def test_scattered_ids_are_read_in_even_ranges(spark, database):
    shapes = open_source(spark, replace(database, rows_per_query=10)).shapes
    sizes = shapes.groupBy(spark_partition_id()).count()
    assert [row["count"] for row in sizes.collect()] == [10] * 9
    assert sorted(row.shape_id for row in shapes.collect()) == SCATTERED_IDS


def test_connections_are_limited(spark, database):
    shapes = open_source(
        spark, replace(database, rows_per_query=10, max_connections=2)
    ).shapes
    assert shapes.rdd.getNumPartitions() == 2 and shapes.count() == len(SCATTERED_IDS)


def test_every_reader_adopts_the_pinned_snapshot_while_it_is_held(spark, monkeypatch):
    # The address, password and snapshot id are made up for the test.
    live = Database("jdbc:postgresql://db.invalid/annotations", {"password": "made-up"})
    connection = MagicMock()
    connection.createStatement().executeQuery().getString.return_value = "0003-001B-1"
    monkeypatch.setattr(jdbc, "_connect", lambda *_: connection)

    with jdbc.pinned(spark, live) as held:
        assert (
            "SNAPSHOT '0003-001B-1'" in held.reader_properties()["sessionInitStatement"]
        )
        assert "made-up" not in repr(held)
        connection.close.assert_not_called()
    connection.close.assert_called_once()
    with pytest.raises(ValueError, match="snapshot id"):
        replace(live, snapshot_id="1'; --")


@pytest.mark.parametrize(
    "job", [plans.database_live_extract, plans.export_validated, plans.export_prior_day]
)
def test_a_job_reads_postgresql_only_while_one_snapshot_is_held(
    spark, tidy, monkeypatch, job
):
    # A stand-in server with a made-up address and snapshot id, which serves the tidy tables.
    connection, sessions = MagicMock(), []
    connection.createStatement().executeQuery().getString.return_value = "0003-001B-1"

    def serve(reader, url, relation, predicates, properties):
        sessions.append(properties.get("sessionInitStatement", ""))
        rows = spark.read.parquet(
            f"{tidy}/{re.search(r'engine_[a-z]+', relation)[0]}.parquet"
        )
        if "histogram" in relation:
            return rows.selectExpr(
                "min(id) AS low", "max(id) AS high", "count(*) AS n_rows"
            )
        return rows

    def assert_held(step) -> None:
        assert not (connection.close.called and tidy in get_query_plan(step))

    monkeypatch.setattr(jdbc, "_connect", lambda *_: connection)
    monkeypatch.setattr(DataFrameReader, "jdbc", serve)
    with on_every_write(assert_held):
        result = job(spark, Database("jdbc:postgresql://db.invalid/annotations"))
    assert_held(result)
    connection.close.assert_called_once()
    assert sessions and all(
        "SNAPSHOT '0003-001B-1'" in statement for statement in sessions
    )
    assert collect_row_counts(result) == collect_row_counts(
        run_reference_sql(job.__name__, tidy)
    )


class ConcurrentlyModifiedTables(FolderTables):
    """A source whose project is renamed before each of the first `n_edits` readings."""

    def __init__(self, spark, folder: str, n_edits: int):
        super().__init__(spark, folder)
        self.n_edits, self.n_readings = n_edits, 0

    def read(self, table: str):
        if table != "engine_project":
            return super().read(table)
        self.n_readings += 1
        name = f"edit {min(self.n_readings, self.n_edits)}"
        return super().read(table).withColumn("name", lit(name))


def test_live_extract_copies_again_until_the_source_holds_still(spark, tidy, store):
    plans.database_live_extract(
        spark, ConcurrentlyModifiedTables(spark, tidy, n_edits=3), store
    )
    assert open_source(spark, store.path(SNAPSHOT)).projects.first()["name"] == "edit 3"


def test_live_extract_gives_up_without_releasing_the_copy(spark, tidy, store):
    with pytest.raises(SourceKeptChanging, match="engine_project"):
        plans.database_live_extract(
            spark, ConcurrentlyModifiedTables(spark, tidy, 99), store, max_attempts=2
        )
    with pytest.raises(IncompleteSnapshot):
        open_source(spark, store.path(SNAPSHOT))


def test_a_stopped_snapshot_is_refused_until_it_is_taken_again(
    spark, tidy, messy, store
):
    expected = collect_row_counts(plans.source_snapshot(spark, tidy, store))
    with stopped_at(Warehouse, "replace", lambda _, name, *__: "engine_image" in name):
        plans.source_snapshot(spark, messy, store)
    with pytest.raises(IncompleteSnapshot):
        plans.shape_labels(spark, store.path(SNAPSHOT))
    assert collect_row_counts(plans.source_snapshot(spark, tidy, store)) == expected


def test_a_snapshot_is_not_overwritten_from_itself(spark, tidy, store, root):
    plans.source_snapshot(spark, tidy, store)
    with pytest.raises(ValueError, match="its own replacement"):
        plans.source_snapshot(spark, f"{root}/{SNAPSHOT}/", store)
    assert open_source(spark, root / SNAPSHOT).jobs.count() == 3


def test_a_source_with_wrong_columns_is_refused(spark, store, root, tmp_path):
    source = write_source(tmp_path / "source", **make_baseline_rows())
    pq.write_table(pa.table({"id": [1]}), f"{source}/engine_label.parquet")
    pq.write_table(
        pa.table({"id": ["1"], "name": ["yard"]}), f"{source}/engine_project.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="project.id is string.*label.name is missing"
    ):
        plans.source_snapshot(spark, source, store)
    assert not root.exists()
