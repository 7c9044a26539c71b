"""Distributed word clustering with the exchange algorithm.

The exchange algorithm (Kneser and Ney, 1993) moves each word to the class that maximizes the
likelihood of a class bigram model. As in Uszkoreit and Brants (2008), the words' neighbour counts
stay on the executors. In each pass, a task processes a block of words with its own copy of the
class bigram count matrix. Only that matrix and the moves are collected to the driver, which sends
the tasks one class id per word.

The items being clustered are called *units* and have zero-based ids. Unit 0 marks text boundaries
and is the only member of class 0. Frequent words should have nearby ids, so that they share a block
and each move accounts for the previous ones.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from labelyard.storage.scratch import materialize, releasing_scratch

_BLOCK_UNITS = 1024

# Number of bigrams a task buffers before packing, and maximum neighbour entries per chunk.
_BIGRAMS_AT_ONCE, _PIECE_ENTRIES = 500_000, 2048

# Shuffle fan-in: the number of map tasks whose corresponding chunks go to the same reducer.
_SENDERS = 64

# Counts are serialized as packed arrays. `slot` is 2 * the unit's offset in its block + the side.
_NEIGHBOUR_DTYPE = np.dtype([("slot", "<i2"), ("other", "<i4"), ("count", "<u2")])
_CELL_DTYPE = np.dtype([("cell", "<i4"), ("count", "<i8")])


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def _add_unit(
    pairs: np.ndarray,
    class_id: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
):
    pairs[class_id] += after
    pairs[:, class_id] += before
    pairs[class_id, class_id] += self_count


def find_best_class(
    pairs: np.ndarray,
    current_class: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
) -> int:
    """Return the class assignment for a unit that maximizes `log_likelihood`.

    `after` and `before` count its neighbours by class. `self_count` is how often it follows itself.
    """
    base_pairs = pairs.copy()
    _add_unit(base_pairs, current_class, -after, -before, -self_count)
    totals = base_pairs.sum(axis=1) + before
    diag = base_pairs.diagonal()
    # Only the cells of classes that occur next to the unit change.
    counts = np.concatenate([after, before])
    nonzero_idx = counts.nonzero()[0]
    cells = np.concatenate([base_pairs.T, base_pairs])[nonzero_idx]
    # A class's row and column intersect on the diagonal, so that cell gets both counts at once.
    diag_counts = diag + after + before + self_count, diag + after, diag + before, diag
    terms = _x_log_x(
        np.array([*diag_counts, totals + after.sum() + self_count, totals])
    )
    gain = (_x_log_x(cells + counts[nonzero_idx, None]) - _x_log_x(cells)).sum(axis=0)
    gain += terms[0] - terms[1] - terms[2] + terms[3] - 2 * (terms[4] - terms[5])
    best_class = 1 + int(gain[1:].argmax())
    return (
        best_class if gain[best_class] > gain[current_class] + 1e-6 else current_class
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Iterator]]:
    """Group consecutive rows by their `first` unit, and yield it with their unpacked `counts`."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["first"].to_pylist(), batch["counts"])
    )
    for first, group in groupby(rows, lambda row: row[0]):
        yield first, (np.frombuffer(counts.as_buffer(), dtype) for _, counts in group)


def _count_block_contexts(
    classes: np.ndarray, n_classes: int, first: int, chunks: Iterable
) -> np.ndarray:
    """Count a block's neighbours by unit, side and class. Self-bigrams go in an extra class."""
    cells = np.zeros(_BLOCK_UNITS * 2 * (n_classes + 1), np.int64)
    for chunk in chunks:
        slot, neighbour, count = (
            chunk[name].astype(np.int64) for name in _NEIGHBOUR_DTYPE.names
        )
        column = np.where(neighbour == first + slot // 2, n_classes, classes[neighbour])
        np.add.at(cells, slot * (n_classes + 1) + column, count)
    return cells.reshape(_BLOCK_UNITS, 2, n_classes + 1)


def _count_contexts(classes: np.ndarray, n_classes: int, batches: Iterator) -> Iterator:
    """Yield each block's packed context `counts`, then one row with their total class `pairs`."""

    def make_row(
        first: int | None, counts: bytes | None, pairs: bytes | None
    ) -> pa.RecordBatch:
        schema = pa.schema(
            {"first": pa.int64(), "counts": pa.binary(), "pairs": pa.binary()}
        )
        return pa.record_batch([[first], [counts], [pairs]], schema=schema)

    pairs = np.zeros((n_classes, n_classes), np.int64)
    for first, chunks in _iter_blocks(batches, _NEIGHBOUR_DTYPE):
        contexts = _count_block_contexts(classes, n_classes, first, chunks)
        block_classes = classes[first : first + _BLOCK_UNITS]
        after = contexts[: len(block_classes), 0]
        np.add.at(pairs, block_classes, after[:, :-1])
        np.add.at(pairs, (block_classes, block_classes), after[:, -1])
        yield make_row(first, _pack_cells(contexts), None)
    yield make_row(None, None, _pack_cells(pairs))


def _pack_cells(counts: np.ndarray) -> bytes:
    cells = np.flatnonzero(counts != 0)
    return np.rec.fromarrays([cells, counts.ravel()[cells]], _CELL_DTYPE).tobytes()


def _sum_class_pairs(context_counts: DataFrame, n_classes: int) -> np.ndarray:
    """Sum the per-partition `pairs` from `_count_contexts` on the driver."""
    pairs = np.zeros(n_classes**2)
    for (packed,) in context_counts.select("pairs").dropna().collect():
        entries = np.frombuffer(packed, _CELL_DTYPE)
        pairs[entries["cell"]] += entries["count"]
    return pairs.reshape(n_classes, n_classes)


def _propose_moves(
    classes: np.ndarray, all_pairs: np.ndarray, batches: Iterator
) -> Iterator:
    for first, chunks in _iter_blocks(batches, _CELL_DTYPE):
        contexts = np.zeros((_BLOCK_UNITS, 2, len(all_pairs) + 1))
        for chunk in chunks:
            contexts.reshape(-1)[chunk["cell"]] += chunk["count"]
        block_classes = classes[first : first + _BLOCK_UNITS].copy()
        pairs = all_pairs.copy()
        for offset, (current, (after, before)) in enumerate(
            zip(block_classes.tolist(), contexts)
        ):
            counts = after[:-1], before[:-1], after[-1]
            if (
                current
                and (best_class := find_best_class(pairs, current, *counts)) != current
            ):
                _add_unit(pairs, current, *(-count for count in counts))
                _add_unit(pairs, best_class, *counts)
                block_classes[offset] = best_class
        yield pa.record_batch({"first": [first], "chosen": [block_classes.tobytes()]})


def _split_large_counts(
    left: np.ndarray, right: np.ndarray, count: np.ndarray
) -> tuple:
    """Split the few bigrams whose count would overflow one entry across several entries."""
    max_count = np.iinfo(_NEIGHBOUR_DTYPE["count"]).max
    overflow_idx = np.flatnonzero(count >= max_count)
    repeat_idx = np.repeat(overflow_idx, count[overflow_idx] // max_count)
    counts = np.append(count % max_count, np.full(len(repeat_idx), max_count)).astype(
        _NEIGHBOUR_DTYPE["count"]
    )
    return (
        np.append(left, left[repeat_idx]),
        np.append(right, right[repeat_idx]),
        counts,
    )


def _build_block_chunks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index every bigram under both of its units, and split each block's entries into chunks."""
    bigrams = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    left, right, count = _split_large_counts(*bigrams)
    slots = np.append(2 * left.astype(np.int64), 2 * right.astype(np.int64) + 1)
    order = np.argsort(slots)
    block, slot = np.divmod(slots[order], 2 * _BLOCK_UNITS)
    columns = slot, np.append(right, left)[order], np.tile(count, 2)[order]
    entries = np.asarray(np.rec.fromarrays(columns, _NEIGHBOUR_DTYPE))
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for first, block_entries in zip(
        block[starts] * _BLOCK_UNITS, np.split(entries, starts[1:])
    ):
        offsets = np.arange(0, len(block_entries), _PIECE_ENTRIES)
        packed = [
            block_entries[offset : offset + _PIECE_ENTRIES].tobytes()
            for offset in offsets
        ]
        yield pa.record_batch(
            {"first": np.full(len(offsets), first), "cut": offsets, "counts": packed}
        )


def _pack_bigrams(
    bigrams_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in bigrams_of(batches):
        buffer.append(batch.select(["left", "right", "count"]))
        n_buffered += len(batch)
        if n_buffered >= _BIGRAMS_AT_ONCE:
            yield from _build_block_chunks(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _build_block_chunks(buffer)


def _neighbour_lists(rows: DataFrame, bigrams_of: Callable) -> DataFrame:
    """Build each block's neighbour list, in chunks.

    The partition key includes the chunk's offset in its block to limit skew. Neighbours of frequent
    words are spread over many tasks, while those of rare words are co-located in a few tasks, where
    they aggregate into a small number of context counts.
    """
    chunks = rows.mapInArrow(
        partial(_pack_bigrams, bigrams_of), "first long, cut long, counts binary"
    )
    chunks = chunks.withColumn("senders", floor(spark_partition_id() / _SENDERS))
    repartitioned = chunks.repartition("first", "cut", "senders").select(
        "first", "counts"
    )
    return materialize(repartitioned.sortWithinPartitions("first"), "neighbours")


def _run_exchange_pass(
    context_counts: DataFrame, classes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the class assignments after one pass over all units."""
    n_cores = context_counts.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(len(classes) // _BLOCK_UNITS + 1, 2 * n_cores)
    moves = (
        context_counts.select("first", "counts")
        .dropna()
        # Cost scales with units, not bytes, so fix the partition count to prevent AQE coalescing.
        .repartition(n_tasks, "first")
        .sortWithinPartitions("first")
        .mapInArrow(
            partial(_propose_moves, classes, pairs), "first long, chosen binary"
        )
    )
    new_classes = classes.copy()
    for first, packed in moves.collect():
        new_classes[first : first + _BLOCK_UNITS] = np.frombuffer(packed, classes.dtype)
    return new_classes


@releasing_scratch()
def exchange_classes(
    bigrams: DataFrame,
    n_units: int,
    n_classes: int,
    passes: int,
    bigrams_of: Callable = iter,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units of `bigrams` (`left`, `right`, `count`), summing duplicate pairs' counts.

    Other input schemas are supported if `bigrams_of` converts their Arrow batches into bigram
    batches. The bigrams are then packed in the same task that counts them.

    Returns each unit's class and the class bigram count matrix. Concurrent moves in different
    blocks can conflict, so the result is the state with the highest likelihood across all passes.
    """
    neighbours = _neighbour_lists(bigrams, bigrams_of)
    round_robin = np.append(0, np.arange(n_units - 1) % (n_classes - 1) + 1)
    classes = round_robin.astype(np.min_scalar_type(n_classes))
    states = []
    while not states or not np.array_equal(classes, states[-1][0]):
        with releasing_scratch():
            count_fn = partial(_count_contexts, classes, n_classes)
            counts = neighbours.mapInArrow(
                count_fn, "first long, counts binary, pairs binary"
            )
            is_last = len(states) >= passes
            counts = counts if is_last else materialize(counts, "contexts")
            states.append((classes, _sum_class_pairs(counts, n_classes)))
            classes = classes if is_last else _run_exchange_pass(counts, *states[-1])
    return max(states, key=lambda state: log_likelihood(state[1]))
