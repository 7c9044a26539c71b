"""Tests that concurrent steps inherit the calling job's local properties and scratch scope."""

import time
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from labelyard.concurrency import run_concurrently
from labelyard.storage.scratch import materialize, releasing_scratch


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name: str) -> tuple:
        barrier.wait()
        return name, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "export")
    results = run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    )
    sc.setLocalProperty("owner", None)
    assert results == [("first", "export"), ("second", "export")]


def test_failure_waits_for_other_steps_and_cleans_up_scratch_tables(spark):
    scratch_files = []

    def materialize_after_delay() -> None:
        time.sleep(0.2)
        scratch_files.extend(materialize(spark.range(3), "late").inputFiles())

    with pytest.raises(ZeroDivisionError), releasing_scratch():
        run_concurrently(spark, lambda: 1 / 0, materialize_after_delay)
    assert scratch_files and not any(
        Path(urlparse(path).path).exists() for path in scratch_files
    )
