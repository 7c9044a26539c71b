"""Helpers for comparing job results with their reference SQL."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from labelyard.definitions import build_query
from labelyard.sources.schemas import SCHEMAS


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in `source_dir`."""
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(table)
    return connection


def run_reference_sql(name: str, source_dir: str | Path) -> pa.Table:
    """Run the reference SQL for `name` against the tables in `source_dir`."""
    return connect(source_dir).sql(build_query(name)).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `df.explain("formatted")` as a string."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Return the rows of a result as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*[map(_to_hashable, column.to_pylist()) for column in table.columns])
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sql_types(table: pa.Table) -> list:
    return duckdb.connect().from_arrow(table).types


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a float tolerance."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert _sql_types(actual) == _sql_types(expected), _sql_types(actual)
    actual_counts = collect_row_counts(actual)
    expected_counts = collect_row_counts(expected)
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    rows_match = len(extra) == len(missing) and all(
        all(map(_is_close, actual_row, expected_row))
        for actual_row, expected_row in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
