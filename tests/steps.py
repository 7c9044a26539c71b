"""Helpers for inspecting the query plans of a job's intermediate writes and final result."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import get_query_plan

# Physical operators that don't scale: joins without a join key, and row-at-a-time Python UDFs.
_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scales(rows: DataFrame) -> None:
    """Assert that the physical plan of `rows` has no operators known to scale poorly."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan]


@contextmanager
def on_every_write(inspect) -> Iterator[None]:
    """Call `inspect` on each DataFrame just before it is written, from any thread."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, rows: DataFrame) -> None:
        inspect(rows)
        original_init(writer, rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", patched_init)
        yield


def capture_query_plans(job, *args, **kwargs) -> str:
    """Run a job and return the query plans of every DataFrame it writes or returns."""
    plans = []
    with on_every_write(lambda rows: plans.append(get_query_plan(rows))):
        plans.append(get_query_plan(job(*args, **kwargs)))
    return "\n".join(plans)
