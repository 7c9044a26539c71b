"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from labelyard.errors import InvalidRequest
from labelyard.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import corpus, with_clashing_columns

SOURCES = ["hot"] * 601 + ["b"] * 240 + [None] * 150 + ["rare"] * 12
ROWS = [(n, f"text {n}", source) for n, source in enumerate(SOURCES)]


def _assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    shard_slots = [
        sorted(row.slot for row in rows if row.shard == n) for n in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots)
    assert sum(map(len, shard_slots)) == len(rows)
    assert max(map(len, shard_slots)) - min(map(len, shard_slots)) <= 1


@pytest.fixture(scope="module")
def sharded(spark_in_pieces):
    return assign_shards(corpus(spark_in_pieces, ROWS), 6)


def test_each_shard_and_its_first_half_preserve_source_distribution(sharded):
    rows = sharded.collect()
    _assert_balanced_and_contiguous(rows, 6)
    for subset in (rows, [row for row in rows if row.slot < 84]):
        counts = Counter((row.shard, row.source) for row in subset)
        for source, size in Counter(SOURCES).items():
            expected = size * len(subset) / len(rows) / 6
            assert all(
                abs(counts[shard, source] - expected) < 2.5 for shard in range(6)
            )


def test_assignments_depend_on_seed_but_not_on_input_layout(spark, sharded):
    def collect_assignments(df):
        return sorted(df.select("doc_id", "shard", "slot").collect())

    docs = with_clashing_columns(corpus(spark, ROWS[::-1])).repartition(3)
    assert collect_assignments(assign_shards(docs, 6)) == collect_assignments(sharded)
    assert collect_assignments(assign_shards(docs, 6, seed=1)) != collect_assignments(
        sharded
    )


def test_duplicate_rows_and_null_ids_each_get_a_slot(spark):
    input_rows = [(1, "same", "a")] * 40 + [
        (1, "other", "a"),
        (None, None, None),
        (None, "x", None),
    ]
    rows = assign_shards(corpus(spark, input_rows), 50).collect()
    _assert_balanced_and_contiguous(rows, 50)
    assert Counter(row[:3] for row in rows) == Counter(input_rows)


def test_written_shards_are_in_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(6):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(slots) > 160 and slots == list(range(len(slots)))


def test_rejects_zero_shards(spark):
    with pytest.raises(InvalidRequest):
        assign_shards(corpus(spark, []), 0)
