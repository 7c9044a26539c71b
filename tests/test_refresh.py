"""Tests that an incremental label table refresh matches a Python log replay and full rebuild."""

import random
from collections import Counter
from itertools import pairwise

from labelyard import plans
from labelyard.session import at_least_partitions
from labelyard.sources.schemas import ID_NAMES, SCHEMAS
from labelyard.storage.warehouse import Warehouse
from tests.comparison import run_reference_sql, collect_row_counts
from tests.interruptions import stopped_at
from tests.sources import (
    Rows,
    may_datetime,
    make_messy_rows,
    make_baseline_rows,
    write_source,
)

JUNE_2 = may_datetime(33)


def make_write_log_row(
    write_id: int, txn_id: int, table: str, op: str, row: tuple
) -> tuple:
    values_by_column = dict(zip([ID_NAMES[table], *SCHEMAS[table].names[1:]], row))
    return (
        write_id,
        txn_id,
        table,
        op,
        *map(values_by_column.get, SCHEMAS["engine_writes"].names[4:]),
    )


def make_random_writes(rows: Rows) -> list[tuple]:
    """Generate writes to every table, mixing values from two rows and often repeating a row id."""
    rng, writes = random.Random(0), []
    for write_id in range(250):
        table = rng.choice(
            [*ID_NAMES, "engine_labeledshape", *["engine_trackedshape"] * 3]
        )
        target_row = rng.choice(rows[table][:25])
        other_row = rng.choice(rows[table])
        row_id = rng.choice([target_row[0], target_row[0], write_id])
        values = map(rng.choice, zip(target_row[1:], other_row[1:]))
        op = rng.choice(["insert", "update", "update", "delete"])
        writes.append((write_id, rng.randrange(40), table, op, (row_id, *values)))
    return writes


def replay_writes(rows: Rows, writes: list[tuple], commits: dict, as_of) -> Rows:
    tables = {table: {row[0]: row for row in rows[table]} for table in ID_NAMES}
    committed = [
        write for write in writes if write[1] in commits and commits[write[1]] <= as_of
    ]
    for _, _, table, op, row in sorted(
        committed, key=lambda w: (commits[w[1]], w[1], w[0])
    ):
        tables[table][row[0]] = None if op == "delete" else row
    return {
        table: list(filter(None, rows_by_id.values()))
        for table, rows_by_id in tables.items()
    }


def test_refresh_changes_match_diff_between_full_rebuilds(spark, store, tmp_path):
    rows = make_messy_rows(seed=2)
    writes = make_random_writes(rows)
    commits = {txn: may_datetime(32 + txn * 7 % 3) for txn in range(30)}
    log = [make_write_log_row(*write) for write in writes + writes[:20]]
    source = write_source(
        tmp_path / "source",
        **rows | {"engine_writes": log, "write_commits": commits.items()},
    )
    snapshots = [
        replay_writes(rows, writes, commits, as_of)
        for as_of in (may_datetime(1), JUNE_2, may_datetime(99))
    ]
    full_builds = [
        collect_row_counts(
            run_reference_sql(
                "label_table_build", write_source(tmp_path / str(i), **snapshot)
            )
        )
        for i, snapshot in enumerate(snapshots)
    ]
    expected = Counter()
    for refresh_no, (before, after) in enumerate(pairwise(full_builds), start=1):
        expected.update((refresh_no, "added", *row) for row in after - before)
        expected.update((refresh_no, "removed", *row) for row in before - after)

    with stopped_at(
        Warehouse, "replace", lambda _, name, *__: "rows/0000000002-delta" in name
    ):
        plans.label_table_refresh(spark, source, store)
    assert (
        collect_row_counts(spark.table(store.table_name("current_labels")))
        == full_builds[1]
    )
    assert (
        collect_row_counts(plans.label_table_refresh(spark, source, store)) == expected
    )
    assert (
        collect_row_counts(spark.table(store.table_name("current_labels")))
        == full_builds[2]
    )
    assert len({row[:2] for row in expected}) == 4


def test_refresh_rewrites_only_changed_jobs_and_is_idempotent(
    spark, store, root, tmp_path
):
    log = [
        make_write_log_row(
            1, 1, "engine_labeledshape", "update", (2, 2, 2, 0, "2,0,9,9")
        ),
        make_write_log_row(2, 1, "engine_labeledshape", "delete", (1,)),
        make_write_log_row(
            3, 1, "engine_labeledshape", "insert", (1, 1, 1, 0, "1,0,9,9")
        ),
        make_write_log_row(4, 2, "engine_job", "delete", (3,)),
    ]
    rows = make_baseline_rows() | {"engine_writes": log, "write_commits": [(1, JUNE_2)]}
    source = write_source(tmp_path / "source", **rows)
    changes = plans.label_table_refresh(spark, source, store).select(
        "change", "job_id", "class"
    )
    assert sorted(changes.collect()) == [("added", 2, "dog"), ("removed", 2, "car")]
    assert (
        spark.read.parquet(store.path("current_labels/rows/0000000001-delta")).count()
        == 1
    )

    part_files = set(root.rglob("part-*"))
    assert plans.label_table_refresh(spark, source, store).count() == 2
    assert set(root.rglob("part-*")) == part_files


def make_long_job_rows() -> Rows:
    """Build a 200-frame job with one shape per frame and a track with keyframes at 0 and 197."""
    return make_baseline_rows() | {
        "engine_segment": [(1, 1, 0, 199)],
        "engine_image": [
            (frame, 1, frame, f"{frame}.png") for frame in range(200) if frame != 197
        ],
        "engine_labeledshape": [
            (frame, 1, 1, frame, "1,0,9,9") for frame in range(200)
        ],
        "engine_trackedshape": [
            (1, 1, 0, False, "0,0,5,5"),
            (2, 1, 197, False, "1,1,6,6"),
        ],
    }


def test_long_job_delta_stores_only_changed_labels(spark, store, tmp_path):
    log = [
        make_write_log_row(1, 1, "engine_labeledshape", "update", (7, 1, 1, 7, None)),
        make_write_log_row(2, 1, "engine_image", "update", (90, 1, 90, "moved.png")),
        make_write_log_row(3, 2, "engine_labeledshape", "delete", (7,)),
    ]
    rows = make_long_job_rows() | {
        "engine_writes": log,
        "write_commits": [(1, JUNE_2), (2, may_datetime(34))],
    }
    changes = plans.label_table_refresh(
        spark, write_source(tmp_path / "source", **rows), store
    )
    assert Counter((row.refresh_no, row.frame) for row in changes.collect()) == {
        (1, 7): 2,
        (1, 90): 4,
        (2, 7): 1,
    }
    assert (
        spark.read.parquet(store.path("current_labels/rows/0000000001-delta")).count()
        == 3
    )
    assert spark.table(store.table_name("current_labels")).count() == 2 * 199 - 1


def test_deleting_frame_with_keyframe_updates_later_frames(spark, tmp_path):
    log = [make_write_log_row(1, 1, "engine_data", "update", (1, "197"))]
    rows = make_long_job_rows() | {"engine_writes": log, "write_commits": [(1, JUNE_2)]}
    changes = plans.label_table_refresh(spark, write_source(tmp_path, **rows))
    assert sorted(changes.select("change", "frame", "points").collect()) == [
        *[("added", frame, "0,0,5,5") for frame in (198, 199)],
        *[("removed", frame, "1,1,6,6") for frame in (198, 199)],
    ]


def test_at_least_partitions_is_scoped_and_applies_only_if_unset(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with at_least_partitions(session, 50), at_least_partitions(session, 90):
        assert session.conf.get(conf_key) == "50"
    with at_least_partitions(session, 2):
        assert session.conf.get(conf_key, None) is None
