"""Finding benchmark items in training documents, even with their passages reordered.

A *seed* is a run of `min_match` words. Documents are joined to items on shared seeds, each such
pair is covered by greedy string tiling, and an item has leaked if the tiles cover enough of it or
if one of them is too long to be chance.

Two steps keep the join small, and neither loses a leak. A bitmap of the benchmark's seeds, of
bounded size, sifts the documents' seeds before anything is shuffled. And an item isn't looked up by
its most widely shared seeds, such as a question template, as long as these alone could not cover
enough of it. A pair is tiled from the seeds that it shares, however long the document is.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from labelyard.errors import InvalidRequest
from labelyard.llm.rows import anti_join_ids
from labelyard.llm.tiling import greedy_string_tiling
from labelyard.llm.words import tokenize_alphanumeric, map_texts, window_hashes
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.storage.scratch import materialize, stores_result

# The bitmap has this many bits for each seed, but never more than 32 MB.
_BITS_PER_SEED, _MAX_BITS = 2048, 2**28

_HITS_SCHEMA = "array<struct<place: long, seed: long, start: long, end: long>>"
_TILES_SCHEMA = "array<struct<item_word: long, n_words: long, start: long, end: long>>"


def _hash_item_words(min_match: int, texts: pa.Array) -> Iterator[tuple]:
    words = tokenize_alphanumeric(texts)
    for hashes in (words.hashes[own] for own in words.by_text()):
        yield hashes.view(np.int64), window_hashes(hashes, min_match).view(np.int64)


def _build_seed_bitmap(items: DataFrame, n_seeds: int) -> np.ndarray:
    """The bytes of a bitmap in which the low bits of every seed name a bit that is set."""
    n_bits = min(2 ** (_BITS_PER_SEED * max(n_seeds, 1)).bit_length(), _MAX_BITS)
    bits = items.select(explode("seeds").alias("seed")).selectExpr(
        f"seed & {n_bits - 1} AS bit"
    )
    cells = bits.groupBy(shiftright("bit", 6)).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    places, values = (column.to_numpy() for column in cells.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[places] = values
    return bitmap.view(np.uint8)


def _select_signature_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return `item` and `seed`, such that a leak of the item holds at least one of its seeds."""
    places = items.select("item", "least", posexplode(arrays_zip("words", "seeds")))
    places = places.select("item", "least", "pos", col("col.seeds").alias("seed"))
    sharing = prepare_skew_join_lookup(places.dropna().groupBy("seed").count(), "seed")

    # Seeds are given up in turn, the most shared first, until they would cover `least` words.
    item = Window.partitionBy("item")
    turn = row_number().over(item.orderBy(desc_nulls_last("count"), "pos"))
    covered_at = F.min("turn").over(item.orderBy("pos").rowsBetween(1 - min_match, 0))
    is_enough = row_number().over(item.orderBy("covered_at")) == col("least")
    return (
        places.join(sharing, "seed", "left")
        .withColumn("turn", turn)
        .withColumn("covered_at", covered_at)
        .withColumn("is_enough", is_enough)
        .withColumn(
            "limit", F.max(when(col("is_enough"), col("covered_at"))).over(item)
        )
        .where(col("seed").isNotNull() & (col("turn") >= col("limit")))
        .select("item", "seed")
        .distinct()
    )


def _prefilter_seeds(
    bitmap: np.ndarray, min_match: int, least: int, texts: pa.Array
) -> Iterator[list]:
    """List each text's seeds that the bitmap lets through, if they cover `least` of its words."""
    words = tokenize_alphanumeric(texts)
    seeds = window_hashes(words.hashes, min_match).view(np.int64)
    bits = seeds & (8 * len(bitmap) - 1)
    hits = np.flatnonzero(bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
    firsts = np.searchsorted(hits, words.bounds[:-1])
    lasts = np.searchsorted(hits, words.bounds[1:] - min_match, "right")
    for number, own in enumerate(words.by_text()):
        found = hits[firsts[number] : lasts[number]]
        if (
            not len(found)
            or np.minimum(np.diff(found), min_match).sum() + min_match < least
        ):
            yield []
            continue
        places, (starts, ends) = found - own.start, words.spans(number)
        columns = places, seeds[found], starts[places], ends[places + min_match - 1]
        yield list(zip(*(column.tolist() for column in columns)))


def _tile_pair(
    min_match: int, words: list[int], seeds: list[int], hits: list[dict]
) -> list[tuple]:
    """Tile an item with a document, of which only the words in shared seeds can matter."""
    seed_ends = {seed: start + min_match for start, seed in enumerate(seeds)}
    text = []
    starts = {}
    ends = {}
    previous = -min_match
    for hit in hits:
        step = hit["place"] - previous
        end = seed_ends[hit["seed"]]
        text += [None] * (step > min_match) + words[end - min(step, min_match) : end]
        starts[len(text) - min_match], ends[len(text)] = hit["start"], hit["end"]
        previous = hit["place"]
    tiles = greedy_string_tiling(words, text, min_match)
    return [(i, size, starts[j], ends[j + size]) for i, j, size in tiles]


def _compute_tiles(min_match: int) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_TILES_SCHEMA))

    def tile_pairs(words: pa.Array, seeds: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = ([value.as_py() for value in pair] for pair in zip(words, seeds, hits))
        return pa.array([_tile_pair(min_match, *pair) for pair in pairs], arrow_type)

    return arrow_udf(tile_pairs, _TILES_SCHEMA)("words", "seeds", "hits")


@stores_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_covered: int = 10,
    long_tile: int = 13,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each item that a document gives away.

    `benchmark` has `item_id` and `text`. Words are compared without case and punctuation. Tiles
    have at least `min_match` words. They must cover `min_coverage` of the item's words, and at
    least `min_covered` of them or all. A single tile of `long_tile` words is a leak too, however
    long the item is. A tile has its first `item_word`, `n_words`, and its `start` and `end` in the
    document, in code points from 0.

    Texts and items with fewer than `min_match` words, null ones included, match nothing. Repeated
    rows of either table are reported once, and null ids like any others.
    """
    if min(min_match, long_tile) < 1 or not 0 < min_coverage <= 1:
        raise InvalidRequest(
            "A tile needs a word, and the coverage lies between 0 and 1."
        )
    hashed = map_texts(
        partial(_hash_item_words, min_match),
        "words array<long>, seeds array<long>",
        "hash_items",
    )
    size = F.size("words")
    needed = F.least(greatest(ceil(size * min_coverage - 1e-9), lit(min_covered)), size)
    items = benchmark.select("item_id", inline(array(hashed))).where(size >= min_match)
    # No leak of either kind covers fewer words of the item than `least`.
    bounds = {"needed": needed, "least": F.least(needed, lit(long_tile))}
    numbered = {**bounds, "item": monotonically_increasing_id()}
    items = materialize(items.withColumns(numbered), "items")
    n_seeds, least = items.select(
        zeroifnull(F.sum(F.size("seeds"))), F.min("least")
    ).first()

    sift = partial(
        _prefilter_seeds, _build_seed_bitmap(items, n_seeds), min_match, least or 1
    )
    texts = docs.select("doc_id", "text", monotonically_increasing_id().alias("row"))
    hits = texts.select(
        "doc_id", "row", inline(map_texts(sift, _HITS_SCHEMA, "sift_seeds"))
    )
    hits = materialize(hits, "seed-hits")

    candidates = hits.join(_select_signature_seeds(items, min_match), "seed").select(
        "row", "item"
    )
    pairs = (
        candidates.distinct()
        .join(items, "item")
        .select("row", "item", explode(array_distinct("seeds")).alias("seed"))
        .join(hits, ["row", "seed"])
        .groupBy("doc_id", "row", "item")
        .agg(
            sort_array(collect_list(struct("place", "seed", "start", "end"))).alias(
                "hits"
            )
        )
        .join(items, "item")
    )
    # As the output of a generator, the tiles are not worked out again for the filter.
    tiled = pairs.withColumn("tiles", explode(array(_compute_tiles(min_match))))
    covered = aggregate(
        "tiles.n_words", lit(0).cast("long"), lambda total, n: total + n
    )
    coverage = (covered / size).alias("coverage")
    leaks = tiled.where(
        (covered >= col("needed")) | (array_max("tiles.n_words") >= long_tile)
    )
    return leaks.select("doc_id", "item_id", coverage, "tiles").distinct()


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that `leaks` doesn't name.

    Rows without an id can't be told apart, so a leak in one of them removes them all. The texts are
    not shuffled unless there are very many leaks.
    """
    clean = anti_join_ids(docs, leaks)
    return (
        clean
        if leaks.where("doc_id IS NULL").isEmpty()
        else clean.where("doc_id IS NOT NULL")
    )
