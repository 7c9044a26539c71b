"""Build training shards that preserve the corpus's source mixture, using stratified interleaving.

The rows of each source are ordered by a seeded hash and ranked. Dividing by the source's row count
spreads its ranks uniformly over [0, 1), so sorting all rows by this fractional rank interleaves the
sources proportionally. Any contiguous range of that order, such as a shard or part of one, has
roughly the overall mixture. Only ids are ranked; the texts are shuffled once, at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, struct

from labelyard.errors import InvalidRequest
from labelyard.llm.columns import seeded_uniform
from labelyard.llm.prefix_sums import with_prefix_sums
from labelyard.llm.rows import sampling_key, row_key, unpack_rows, join_documents
from labelyard.storage.scratch import materialize, stores_result

# Duplicates of a row are numbered in chunks of this size to bound the exploded array.
_COPIES_PER_CHUNK = 2**16


def _number_duplicates(docs: DataFrame) -> DataFrame:
    """Return one narrow row per input row, with a `copy` number that distinguishes duplicates."""
    counts = docs.groupBy(
        row_key(docs).alias("key"), struct("source").alias("stratum")
    ).count()
    chunk_starts = sequence(lit(1), col("count"), lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("count"), col("first") + _COPIES_PER_CHUNK - 1)
    return counts.withColumn("first", explode(chunk_starts)).select(
        "key", "stratum", explode(sequence(col("first"), chunk_end)).alias("copy")
    )


@stores_result
def _places(docs: DataFrame, n_shards: int, seed: int) -> DataFrame:
    rows = materialize(_number_duplicates(docs), "shard-rows")
    randomized = rows.withColumn(
        "turn", seeded_uniform(seed, sampling_key("key"), "copy")
    )
    ranked = with_prefix_sums(randomized, ["stratum"], "turn", ["key", "copy"], lit(1))

    # Give each source a random offset. Otherwise all single-row sources would get the same rank.
    fraction = (col("before") + seeded_uniform(seed, "stratum")) / col("total")
    fractional_ranks = materialize(
        ranked.select("key", "copy", fraction.alias("fraction")), "shard-ranks"
    )
    interleaved = with_prefix_sums(
        fractional_ranks, [], "fraction", ["key", "copy"], lit(1)
    )

    shard = expr(f"before * {n_shards} div total").cast("int")
    shard_start = expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return interleaved.withColumn("shard", shard).select(
        "key", "shard", (col("before") - shard_start).alias("slot")
    )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within that shard, both zero-based.

    Shard sizes differ by at most one row. The result depends on the rows and `seed`, not on the
    partitioning. A null source is its own stratum. Duplicate rows and rows without an id each get
    their own slot, and duplicates are distributed like unrelated rows.
    """
    if n_shards < 1:
        raise InvalidRequest("There must be at least one shard.")
    return unpack_rows(
        join_documents(_places(docs, n_shards, seed), docs), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
