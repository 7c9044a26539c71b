"""Sort-based deduplication of boilerplate lines shared by many documents.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by hash, document
and position, so the first row of each hash identifies the document that keeps the line, and a task
streams its partition in constant memory. A hot key, such as a line in a third of all documents,
simply spans many partitions. The result is one compressed bitmap per document, which can be stored
and applied later.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from labelyard.errors import InvalidRequest
from labelyard.llm.rows import unpack_rows, pack_row
from labelyard.llm.words import map_texts
from labelyard.storage.scratch import materialize, stores_result

_LINES_SCHEMA = "n_lines long, keys array<struct<hash: binary, positions: array<int>>>"


def _hash_lines(min_chars: int, texts: pa.Array) -> Iterator[tuple]:
    for text in texts.cast(pa.binary()).to_pylist():
        lines = (text or b"").split(b"\n")
        positions = defaultdict(list)
        for position, line in enumerate(lines):
            # On bytes, strip() and lower() only affect ASCII whitespace and A-Z.
            key = line.strip().lower()
            if len(key.decode(errors="replace")) >= min_chars:
                positions[xxhash.xxh3_128_digest(key)].append(position)
        yield len(lines), list(positions.items())


def _scan_sorted_partition(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a sorted partition whose lines should be dropped or are still `undecided`.

    The first and last hash may continue in adjacent partitions, so the first `min_docs` rows of
    each are marked undecided. The lines of their remaining rows are always dropped.
    """
    carryover, first_hash = [], None
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        hashes = rows["hash"]
        first_hash = hashes[0] if first_hash is None else first_hash
        is_run_start = np.append(
            True, np.asarray(pc.not_equal(hashes[1:], hashes[:-1]), bool)
        )
        run_ids = np.cumsum(is_run_start) - 1
        rank = np.arange(len(rows)) - np.flatnonzero(is_run_start)[run_ids]

        is_deferred = (run_ids == run_ids[-1]) & (rank < min_docs)
        is_undecided = (run_ids == 0) & (rank < min_docs) & (hashes[0] == first_hash)
        should_drop = (rank > 0) & (np.bincount(run_ids)[run_ids] >= min_docs)
        flagged = rows.append_column("undecided", pa.array(is_undecided))
        yield flagged.filter((should_drop | is_undecided) & ~is_deferred)
        carryover = [rows.filter(is_deferred)]
    for rows in carryover:
        yield rows.append_column("undecided", pa.repeat(True, len(rows)))


def _find_dropped_positions(
    lines: DataFrame, min_docs: int, doc_order: Column
) -> DataFrame:
    """Return `doc` and its `dropped` line positions for each document with lines to drop."""
    occurrences = lines.select("doc", inline("keys"))
    candidates = materialize(
        occurrences.repartitionByRange("hash", doc_order)
        .sortWithinPartitions("hash", doc_order, "positions")
        .mapInArrow(
            partial(_scan_sorted_partition, min_docs),
            f"{occurrences.schema.toDDL()}, undecided boolean",
        ),
        "line-drops",
    )
    # Each partition contributes at most `min_docs` rows per hash to this window.
    hash_window = Window.partitionBy("hash")
    is_duplicate = row_number().over(hash_window.orderBy(doc_order)) > 1
    should_drop = is_duplicate & (F.count("*").over(hash_window) >= min_docs)
    boundary_drops = (
        candidates.filter("undecided")
        .withColumn("goes", should_drop)
        .filter("goes")
        .drop("goes")
    )
    drops = candidates.filter("NOT undecided").unionByName(boundary_drops)
    return drops.groupBy("doc").agg(flatten(collect_list("positions")).alias("dropped"))


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    """Unpack a keep bitmap to one flag per line, padded with False to a multiple of eight."""
    packed = np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(packed, bitorder="little").view(bool)


@arrow_udf(BinaryType())
def _pack_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    def pack(count: int, positions: list[int]) -> bytes:
        keep_mask = np.ones(count, bool)
        keep_mask[positions] = False
        return zlib.compress(
            np.packbits(keep_mask, bitorder="little"), wbits=-zlib.MAX_WBITS
        )

    return pa.array(map(pack, n_lines.to_pylist(), dropped.to_pylist()), pa.binary())


@arrow_udf(StringType())
def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None or bitmap is None:
            return text
        return b"\n".join(compress(text.split(b"\n"), unpack_bitmap(bitmap)))

    filtered = map(
        filter_text, texts.cast(pa.binary()).to_pylist(), bitmaps.to_pylist()
    )
    return pa.array(filtered, pa.binary()).view(pa.string())


def _doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_digest")).alias("doc")


@stores_result
def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    largest_id_keeps: bool = False,
) -> DataFrame:
    """Return `doc_id`, `text_digest`, `n_lines`, `n_dropped` and `keep_bitmap` for each document.

    Texts are split on line feeds, and a null or empty text is one empty line. Lines are normalized
    by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least `min_chars` code
    points that occurs in at least `min_docs` documents is kept only in the document with the
    smallest id, or the largest if `largest_id_keeps` is set. The bitmap has one bit per line, least
    significant bit first, and is compressed with Deflate.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    if min_docs < 2:
        raise InvalidRequest("A shared line is in at least two documents.")
    line_hashes = map_texts(
        partial(_hash_lines, min_chars), _LINES_SCHEMA, "hash_lines"
    )
    lines = docs.select(_doc_key(), line_hashes.alias("lines")).select("doc", "lines.*")
    lines = materialize(lines.dropDuplicates(["doc"]), "line-hashes")

    doc_id = col("doc.doc_id")
    precedence = bitwise_not(doc_id) if largest_id_keeps else doc_id
    doc_order = struct(doc_id.isNull(), precedence, "doc.text_digest")
    dropped = coalesce("dropped", array().cast("array<int>"))
    return lines.join(
        _find_dropped_positions(lines, min_docs, doc_order), "doc", "left"
    ).select(
        "doc.*",
        "n_lines",
        size(dropped).cast("long").alias("n_dropped"),
        _pack_bitmaps("n_lines", dropped).alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each row's `text` by its keep bitmap, and add `n_lines` and `n_dropped`.

    Null texts stay null. Texts modified since the bitmaps were built are returned unchanged, with
    null counts.
    """
    keyed = bitmaps.withColumn("doc", struct("doc_id", "text_digest"))
    joined = docs.select(_doc_key(), pack_row()).join(keyed, "doc", "left")
    # Only texts with lines to drop are sent to the Python UDF.
    text = col("row.text")
    has_drops = col("n_dropped") > 0
    text = coalesce(_filter_lines(when(has_drops, text), "keep_bitmap"), text)
    return unpack_rows(joined.withColumn("text", text), "text", "n_lines", "n_dropped")
