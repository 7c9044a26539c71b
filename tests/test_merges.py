"""Tests for change feed merges and the underlying versioned table storage."""

import pytest

from labelyard import plans
from labelyard.operators.changes import split_by_arrival
from labelyard.plans.labels.table import AcceptedLabels
from labelyard.plans.workflow.job_states import JobStates
from labelyard.sources import open_source
from labelyard.storage.versioned import VersionedTable
from tests.comparison import (
    assert_results_equal,
    run_reference_sql,
    get_query_plan,
    collect_row_counts,
)
from tests.interruptions import stopped_at
from tests.sources import as_arrow, may_datetime, write_source
from tests.steps import capture_query_plans


@pytest.fixture
def table(store) -> VersionedTable:
    return VersionedTable(
        store, "table", "key bigint, value bigint", ["key"], max_deltas=2
    )


def make_key_value_df(spark, keys: range, value: int):
    return spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"{value}L AS value"
    )


def read_sorted_rows(table: VersionedTable, version: int | None = None) -> list[tuple]:
    return sorted(collect_row_counts(table.read(version)).elements())


def test_deltas_upsert_and_delete_keys_and_trigger_compaction(spark, table, root):
    assert table.latest_version() is None and read_sorted_rows(table) == []
    table.write_full(0, make_key_value_df(spark, range(3), 0))
    table.write_delta(
        1,
        make_key_value_df(spark, range(1, 2), 1),
        keys=make_key_value_df(spark, range(1, 3), 1),
    )
    table.write_delta(
        2,
        make_key_value_df(spark, range(2, 3), 2),
        keys=make_key_value_df(spark, range(0), 2),
    )
    table.write_delta(
        3,
        make_key_value_df(spark, range(1), 3),
        keys=make_key_value_df(spark, range(1), 3),
    )

    assert read_sorted_rows(table, 1) == [(0, 0), (1, 1)]
    assert read_sorted_rows(table) == [(0, 3), (1, 1), (2, 2)]
    assert (root / "table/0000000003-full").is_dir()


def test_uncommitted_version_is_ignored(spark, table, root):
    table.write_full(0, make_key_value_df(spark, range(1), 0))
    writer_without_marker = make_key_value_df(spark, range(5), 1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(root / "table/0000000001-full"))
    assert table.latest_version() == 0 and read_sorted_rows(table) == [(0, 0)]


def test_expire_deletes_only_superseded_versions_from_current_run(
    spark, store, table, root
):
    VersionedTable(store, "table", table.schema).write_full(
        0, make_key_value_df(spark, range(1), 0)
    )
    for version in range(1, 5):
        table.write_delta(
            version, df := make_key_value_df(spark, range(version), version), keys=df
        )
    assert table.expire(keep=3) == [] and read_sorted_rows(table, 2) == [(0, 2), (1, 2)]
    assert table.expire(keep=2) == [store.path("table/0000000000-full")]
    assert {int(path.name[:10]) for path in (root / "table").iterdir()} == {0, 3, 4}
    assert read_sorted_rows(table) == [(key, 4) for key in range(4)]


@pytest.mark.parametrize("wanted", [range(7, 9), range(500, 900)])
def test_small_key_lookup_pushes_down_range_filter(spark, store, wanted):
    table = VersionedTable(
        store, "table", "key bigint, value bigint", ["key"], sorted_by="key"
    )
    table.write_full(0, make_key_value_df(spark, range(5000), 0))
    table.write_delta(
        1,
        make_key_value_df(spark, range(8), 1),
        keys=make_key_value_df(spark, range(8), 1),
    )
    matched_df = table.read_matching(make_key_value_df(spark, wanted, 9))
    assert sorted(collect_row_counts(matched_df)) == [
        (key, int(key < 8)) for key in wanted
    ]
    assert f"GreaterThanOrEqual(key,{wanted.start})" in get_query_plan(matched_df)


@pytest.mark.parametrize("job", [plans.job_state_merge, plans.validated_table_upsert])
def test_rerun_without_new_changes_writes_nothing(spark, messy, store, root, job):
    job(spark, messy, store)
    files_before = set(root.rglob("part-*"))
    assert "GreaterThanOrEqual(logged_at" in capture_query_plans(
        job, spark, messy, store, feed_cuts=[]
    )
    assert set(root.rglob("part-*")) == files_before


def test_merge_handles_out_of_order_feed_delivery(spark, store, tmp_path):
    feed = []
    for day in (3, 1, 2):
        feed += [
            (n, "insert", n, 1, None, may_datetime(1), may_datetime(day, n))
            for n in range(day, 10, 3)
        ]
        source = write_source(tmp_path / str(day), job_changes=feed)
        assert plans.job_state_merge(spark, source, store).count() == len(feed)


def test_job_state_merge_is_idempotent_and_order_independent(spark, messy, store):
    tables = open_source(spark, messy)
    states = JobStates(store, "job_states")
    early, middle, late = split_by_arrival(
        tables.changes, [may_datetime(27), may_datetime(29)]
    )
    states.start(tables.jobs)
    for batch in (late, middle, late, early):
        states.merge(batch)
    states.register("jobs")
    for df in (states.jobs(), spark.table(store.table_name("jobs"))):
        assert_results_equal(df, run_reference_sql("job_state_merge", messy))


def test_accepted_labels_merge_applies_stage_changes_to_affected_jobs_only(
    spark, tidy, store
):
    accepted = AcceptedLabels(open_source(spark, tidy), store)

    def merge_and_get_job_ids(*changes: tuple) -> set[int]:
        rows = [
            (day, op, job, job, stage, may_datetime(day), may_datetime(40))
            for day, op, job, stage in changes
        ]
        accepted.merge(spark.createDataFrame(as_arrow("job_changes", rows)))
        return {row.job_id for row in accepted.labels.read().collect()}

    accepted.start()
    assert merge_and_get_job_ids(
        (29, "update", 2, "acceptance"), (30, "delete", 3, None)
    ) == {1, 2}
    for suffix, job_ids in {"delta": {2}, "keys": {2, 3}}.items():
        written_df = spark.read.parquet(
            store.path(f"accepted_labels/rows/0000000001-{suffix}")
        )
        assert {row.job_id for row in written_df.collect()} == job_ids
    assert merge_and_get_job_ids(
        (28, "update", 3, "acceptance"), (31, "update", 1, "annotation")
    ) == {2}


def test_upsert_recovers_from_failure_between_state_and_label_writes(
    spark, messy, store
):
    def is_first_label_delta(table, version, *_) -> bool:
        return table.name.endswith("rows") and version == 1

    with stopped_at(VersionedTable, "write_delta", is_first_label_delta):
        plans.validated_table_upsert(spark, messy, store)
    result_df = plans.validated_table_upsert(spark, messy, store)
    for df in (result_df, spark.table(store.table_name("accepted_labels"))):
        assert_results_equal(df, run_reference_sql("validated_table_upsert", messy))
