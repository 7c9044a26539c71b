"""Tests for running on a cluster: scan pruning, skew handling and shared scratch storage."""

import os
import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, spark_partition_id

from labelyard import plans
from labelyard.operators import narrowing
from labelyard.operators.numbering import number_slots, with_slots
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.operators.words import explode_large_range_bitmasks
from labelyard.sources import open_source
from labelyard.storage.scratch import materialize, make_scratch_folder
from tests.comparison import get_query_plan, collect_row_counts
from tests.sources import make_baseline_rows, write_source
from tests.steps import on_every_write, capture_query_plans

N_FRAMES = 40_000


@pytest.fixture(scope="module")
def one_long_job(tmp_path_factory) -> str:
    """A skewed source in which one job, one upload and one track hold all rows."""
    frames = range(N_FRAMES)
    rows = make_baseline_rows() | {
        "engine_segment": [(1, 1, 0, N_FRAMES - 1)],
        "engine_image": [(frame, 1, frame, f"{frame}.png") for frame in frames],
        "engine_labeledshape": [(frame, 1, 1, frame, "1,2,3,4") for frame in frames],
        "engine_trackedshape": [
            (frame, 1, frame, False, f"0,0,{frame},9") for frame in frames[::5]
        ],
    }
    return write_source(tmp_path_factory.mktemp("long"), **rows)


def get_scan_details(df, field: str) -> str:
    return " ".join(re.findall(rf"^{field}: (.*)$", get_query_plan(df), re.MULTILINE))


def test_job_filters_are_pushed_down_to_scans(spark, tidy):
    listing_filters = get_scan_details(
        plans.keyframe_listing(spark, tidy), "PushedFilters"
    )
    assert (
        "stage,acceptance" in listing_filters
        and "LessThan(updated_date" in listing_filters
    )
    assert "In(project_id, [32,34])" in get_scan_details(
        plans.shape_labels(spark, tidy), "PushedFilters"
    )
    single_job_plans = capture_query_plans(
        plans.single_job_labels, spark, tidy, job_id=2
    )
    for table, key in {
        "engine_labeledshape": "job_id",
        "engine_image": "data_id",
    }.items():
        filters = re.findall(rf"{table}\.parquet\]\n(.*)", single_job_plans)
        assert filters and all(f"EqualTo({key},2)" in pushed for pushed in filters)


def test_checks_and_counts_prune_large_columns(spark, tidy):
    def get_read_schemas(job) -> str:
        return " ".join(
            re.findall(
                r"^ReadSchema: (.*)$",
                capture_query_plans(job, spark, tidy),
                re.MULTILINE,
            )
        )

    for schemas in map(get_read_schemas, (plans.job_integrity, plans.track_summary)):
        assert (
            "outside" in schemas and "points" not in schemas and "path" not in schemas
        )
    assert "path" not in get_read_schemas(plans.class_distribution)


def test_export_scans_images_twice(spark, tidy):
    assert (
        capture_query_plans(plans.export_all, spark, tidy).count("engine_image.parquet")
        == 2
    )


def test_incremental_export_does_not_aggregate_unrelated_uploads(spark, tmp_path):
    rows = make_baseline_rows()
    rows["engine_data"] += [(data_id, "1") for data_id in range(10, 500)]
    rows["engine_image"] += [
        (100 + data_id, data_id, 0, "x.png") for data_id in range(10, 500)
    ]
    source = write_source(tmp_path, **rows)
    aggregated_rows = []

    def capture_aggregates(df) -> None:
        if "pictured" in df.columns:
            aggregated_rows.extend(df.collect())

    with on_every_write(capture_aggregates):
        assert (
            plans.export_prior_day(spark, source, run_date=date(2024, 5, 27)).count()
            == 3
        )
    assert [(row.data_id, row.n_images) for row in aggregated_rows] == [(1, 3)]


def test_catch_up_backfills_all_dates_in_one_scan(spark, tidy):
    assert (
        capture_query_plans(plans.export_catch_up, spark, tidy).count(
            "engine_labeledshape.parquet"
        )
        == 1
    )


def test_cost_scales_with_annotations_not_segment_length(spark, tmp_path):
    last_frame = 2**31 - 1
    rows = make_baseline_rows() | {
        "engine_segment": [(1, 1, 0, last_frame)],
        "engine_data": [(1, f"7,{last_frame}")],
    }
    source = write_source(tmp_path, **rows)
    expected = {
        plans.job_coverage: (1, last_frame - 1, 3, 3, 3 / (last_frame - 1)),
        plans.keyframe_intervals: (1, 1, 1, last_frame, True, last_frame - 2),
        plans.track_summary: (1, 1, 2, 1, last_frame - 1, last_frame - 2, 1, 1),
        plans.unlabelled_frame_runs: (1, 3, last_frame - 1, last_frame - 4),
    }
    for job, row in expected.items():
        assert list(collect_row_counts(job(spark, source))) == [row]
    assert plans.label_table_build(spark, source).count() == 3


def test_large_range_is_exploded_across_partitions(spark):
    large_range = spark.range(1).selectExpr(
        "id", "5 AS first_frame", "1000000 AS last_frame"
    )
    by_partition = explode_large_range_bitmasks(large_range, "id").groupBy(
        spark_partition_id()
    )
    sizes = [row[1] for row in by_partition.agg(F.sum(bit_count("frames"))).collect()]
    assert sum(sizes) == 999_996 and max(sizes) < 0.4 * sum(sizes)


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark_as_if_huge):
    df = spark_as_if_huge.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    key_counts = df.groupBy("key").count()

    def get_max_partition_share(lookup) -> float:
        joined_rows = (
            df.join(lookup, "key").select(spark_partition_id(), "id", "count").collect()
        )
        return max(Counter(row[0] for row in joined_rows).values()) / len(joined_rows)

    assert (
        get_max_partition_share(prepare_skew_join_lookup(key_counts, "key"))
        < 0.2
        < 0.6
        < get_max_partition_share(key_counts)
    )


@pytest.mark.parametrize(
    ("job", "rows_per_frame"),
    [(plans.label_union, 2), (plans.track_fill_intended, 1), (plans.frame_grid, 1)],
)
def test_long_job_is_distributed_across_partitions(
    spark_as_if_huge, one_long_job, job, rows_per_frame
):
    partition_counts = (
        job(spark_as_if_huge, one_long_job).groupBy(spark_partition_id()).count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == rows_per_frame * N_FRAMES and max(sizes) < 0.4 * sum(sizes)


def test_positions_are_contiguous_across_slices(spark, one_long_job):
    assert (
        plans.track_fill(spark, one_long_job).filter("path = frame || '.png'").count()
        == N_FRAMES
    )


def test_pruning_skips_broadcast_above_track_limit(spark_as_if_huge, tidy, monkeypatch):
    tables = open_source(spark_as_if_huge, tidy)
    assert narrowing.prune_to_jobs(
        tables, tables.jobs.filter("job_id = 2")
    ).keyframes.isEmpty()
    monkeypatch.setattr(narrowing, "_MAX_BROADCAST_TRACKS", -1)
    for job_id, n_keyframes in {1: 1, 2: 0}.items():
        keyframes = narrowing.prune_to_jobs(
            tables, tables.jobs.filter(f"job_id = {job_id}")
        ).keyframes
        assert keyframes.count() == n_keyframes and "Broadcast" not in get_query_plan(
            keyframes
        )


def test_row_numbering_uses_literal_offsets_without_shuffle(spark):
    materialized = materialize(with_slots(spark.range(100, numPartitions=4)), "test")
    plan = get_query_plan(number_slots(materialized, "number"))
    assert (
        "[0,25,50,75]" in plan and "Exchange" not in plan and "json" not in plan.lower()
    )


def test_open_source_preserves_user_join_config(spark_as_if_huge, tidy):
    open_source(spark_as_if_huge, tidy)
    get_conf = spark_as_if_huge.conf.get
    assert get_conf("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold") == "0"
    assert get_conf("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert make_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_job_with_stored_result_cleans_up_only_own_scratch_tables(spark, tidy, store):
    existing_df = materialize(spark.range(3), "test")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    assert plans.export_catch_up(spark, tidy, store).count() == 2
    assert (
        set(os.listdir(checkpoint_dir)) == entries_before and existing_df.count() == 3
    )
    assert plans.export_all(spark, tidy, store).count() == 4
    assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
