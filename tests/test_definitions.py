"""Tests that every job with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from labelyard.cli import JOBS
from labelyard.definitions import has_definition
from labelyard.storage.scratch import materialize
from tests.comparison import assert_results_equal, run_reference_sql
from tests.steps import assert_scales, on_every_write

# Maps each source fixture to the Spark session fixture it runs with.
SESSION_FIXTURES = {"sample": "spark", "messy": "spark_as_if_huge", "empty": "spark"}


@pytest.fixture(scope="module", params=SESSION_FIXTURES)
def comparisons(request):
    """Check the selected jobs on one source concurrently, since planning dominates small runs."""
    source, session = map(
        request.getfixturevalue, (request.param, SESSION_FIXTURES[request.param])
    )

    def compare_to_reference(name: str) -> None:
        result_df = JOBS[name](session, source)
        assert_scales(result_df)
        assert_results_equal(result_df, run_reference_sql(name, source))

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected})
    pool = ThreadPoolExecutor(max_workers=6)
    with on_every_write(assert_scales):
        yield {name: pool.submit(compare_to_reference, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(filter(has_definition, JOBS)))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_materialized_cross_join_is_detected(spark):
    with on_every_write(assert_scales), pytest.raises(AssertionError):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")), "test")


def test_only_estimates_models_and_jobs_with_python_references_lack_reference_sql():
    jobs_without_sql = {name for name in JOBS if not has_definition(name)}
    remaining = jobs_without_sql - {"listing_print", "label_table_refresh"}
    assert {JOBS[name].__module__.split(".")[2] for name in remaining} == {
        "estimates",
        "models",
    }
