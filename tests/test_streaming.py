"""Tests that streams match the reference result regardless of ordering, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labelyard import streaming
from labelyard.sources import Database
from labelyard.sources.schemas import SCHEMAS
from labelyard.storage.warehouse import Warehouse
from labelyard.streaming.runner import TriggerConfig
from tests.comparison import assert_results_equal, run_reference_sql, collect_row_counts
from tests.interruptions import stopped_at
from tests.sources import (
    Rows,
    as_arrow,
    may_datetime,
    make_messy_rows,
    make_baseline_rows,
)

# Job name -> (streaming input table, last output written in the second micro-batch).
STREAMS = {
    "stream_accepted_counts": ("job_changes", "counts/0000000001"),
    "stream_shape_export": ("engine_labeledshape", "labels/batch=1"),
    "stream_stage_counts": ("job_changes", "counts/0000000001"),
    "stream_track_fill": ("engine_trackedshape", "filled/0000000001"),
    "stream_warehouse_ingest": ("warehouse_lines", "report/0000000001"),
    "stream_work_sessions": ("job_changes", "sessions/0000000001"),
}


class FileStreamSource:
    """A source folder in which one table starts empty and is appended to one file at a time."""

    def __init__(self, folder: Path, table: str, static_rows: Rows):
        self.folder, self.table = folder, table
        self.landing = folder / f"{table}.parquet"
        self.landing.mkdir(parents=True)
        for name in set(SCHEMAS) - {table}:
            pq.write_table(
                as_arrow(name, static_rows.get(name, [])), folder / f"{name}.parquet"
            )

    def deliver(self, rows: list[tuple]) -> None:
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            as_arrow(self.table, rows), self.landing / f"{file_index}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_reference_after_out_of_order_batches_and_crash(
    spark, store, tmp_path, name
):
    (table, last_write), rows, job = (
        STREAMS[name],
        make_messy_rows(seed=4),
        getattr(streaming, name),
    )
    source = FileStreamSource(tmp_path / "source", table, rows)
    single_file_trigger = TriggerConfig(files_per_batch=1)
    source.deliver(rows[table][0::3])
    source.deliver(rows[table][1::3])
    with stopped_at(Warehouse, "replace", lambda _, output, *__: last_write in output):
        job(spark, source.folder, store, pace=single_file_trigger)
    source.deliver(rows[table][2::3])

    expected = run_reference_sql(name, source.folder)
    assert_results_equal(
        job(spark, source.folder, store, pace=single_file_trigger), expected
    )
    assert_results_equal(job(spark, source.folder, store), expected)
    if name != "stream_shape_export":
        assert_results_equal(
            spark.table(store.table_name(name.replace("stream", "live"))), expected
        )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_stream_returns_no_rows(spark, store, tmp_path, name):
    source = FileStreamSource(
        tmp_path / "source", STREAMS[name][0], make_baseline_rows()
    )
    assert getattr(streaming, name)(spark, source.folder, store).isEmpty()


def test_late_keyframe_retracts_rows(spark, store, tmp_path):
    source = FileStreamSource(
        tmp_path / "source", "engine_trackedshape", make_baseline_rows()
    )

    def ingest_and_get_frames(keyframe: tuple) -> list[int]:
        source.deliver([keyframe])
        filled = streaming.stream_track_fill(spark, source.folder, store)
        return sorted(row.frame for row in filled.collect())

    assert ingest_and_get_frames((1, 1, 0, False, "A")) == [0, 1, 2]
    assert ingest_and_get_frames((2, 1, 1, True, "A")) == [0]


def test_orphan_keyframe_is_filled_after_track_arrives(spark, store, tmp_path):
    source = FileStreamSource(
        tmp_path / "source", "engine_trackedshape", make_baseline_rows()
    )
    source.deliver([(1, 1, 0, False, "A"), (2, 2, 1, False, "B")])
    assert streaming.stream_track_fill(spark, source.folder, store).count() == 3

    tracks = as_arrow("engine_labeledtrack", [(1, 1, 2), (2, 2, 2)])
    pq.write_table(tracks, source.folder / "engine_labeledtrack.parquet")
    filled = streaming.stream_track_fill(spark, source.folder, store)
    assert_results_equal(filled, run_reference_sql("stream_track_fill", source.folder))
    assert (
        spark.read.parquet(
            store.path("streams/track_fill/filled/0000000001-delta")
        ).count()
        == 2
    )


def test_late_event_merges_two_sessions(spark, store, tmp_path):
    source = FileStreamSource(tmp_path / "source", "job_changes", {})

    def ingest_and_get_sessions(*minutes: int) -> list[tuple]:
        event_times = {
            minute: may_datetime(1, *divmod(minute, 60)) for minute in minutes
        }
        source.deliver(
            [
                (change_id, "update", 1, 1, None, ts, ts)
                for change_id, ts in event_times.items()
            ]
        )
        return sorted(
            collect_row_counts(
                streaming.stream_work_sessions(spark, source.folder, store)
            )
        )

    assert ingest_and_get_sessions(0, 60) == [
        (1, may_datetime(1), may_datetime(1), 1),
        (1, may_datetime(1, 1), may_datetime(1, 1), 1),
    ]
    assert ingest_and_get_sessions(30, 60) == [
        (1, may_datetime(1), may_datetime(1, 1), 3)
    ]
    assert ingest_and_get_sessions(91) == [
        (1, may_datetime(1), may_datetime(1, 1), 3),
        (1, may_datetime(1, 1, 31), may_datetime(1, 1, 31), 1),
    ]
    delta_path = store.path("streams/work_sessions/sessions/0000000002-delta")
    assert spark.read.parquet(delta_path).count() == 1


def test_replayed_batch_writes_each_line_exactly_once(spark, store, tmp_path):
    source = FileStreamSource(tmp_path / "source", "warehouse_lines", {})
    source.deliver(
        [(1, "all_labels.csv", "0,a.png,car,1"), (2, "all_labels.csv", "cut")]
    )
    with stopped_at(Warehouse, "replace", lambda _, output, *__: "report" in output):
        streaming.stream_warehouse_ingest(spark, source.folder, store)
    streaming.stream_warehouse_ingest(spark, source.folder, store)

    for output, line_id in {"records": 1, "quarantine": 2}.items():
        output_df = spark.read.parquet(store.path(f"streams/warehouse_ingest/{output}"))
        assert [row.line_id for row in output_df.collect()] == [line_id]


def test_streaming_rejects_database_source(spark, store):
    with pytest.raises(ValueError, match="folder of Parquet tables"):
        streaming.stream_stage_counts(spark, Database("jdbc:derby:memory:none"), store)
