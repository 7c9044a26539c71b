"""Convert between frames, frame ranges and frame bitmasks.

Frame sets are stored as bitmasks in 64-bit words (see `labelyard.functions.masks`), so no single
row or task has to hold a long video or a long list of frames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence, when

from labelyard.functions import masks

# Long ranges are distributed across tasks in chunks of 2^13 frames.
_CHUNK_BITS = 13


def with_word_index(df: DataFrame, frame_column: str = "frame") -> DataFrame:
    """Add `word`, the index of the bitmask word containing each row's frame."""
    return df.withColumn("word", masks.word_index(frame_column))


def with_frame_bitmask(df: DataFrame) -> DataFrame:
    """Add `word` and a `frames` bitmask with only the bit for the row's frame set."""
    return df.withColumns(
        {"word": masks.word_index("frame"), "frames": masks.bit_mask("frame")}
    )


def explode_range_bitmasks(
    ranges: DataFrame, start: str = "first_frame", end: str = "last_frame"
) -> DataFrame:
    """Explode each frame range into one row per `word`, with its `frames` bitmask for that word.

    Ranges that are empty or have a null endpoint are dropped.
    """
    word_indices = sequence(masks.word_index(start), masks.word_index(end))
    exploded = ranges.withColumn(
        "word", explode(when(expr(f"{start} <= {end}"), word_indices))
    )
    return exploded.withColumn("frames", masks.range_mask(start, end))


def explode_large_range_bitmasks(
    ranges: DataFrame,
    partition_key: str,
    start: str = "first_frame",
    end: str = "last_frame",
) -> DataFrame:
    """Like `explode_range_bitmasks`, for ranges that may be too long for one task.

    Ranges are chunked and repartitioned by `partition_key` and chunk start before being exploded.
    """
    spark = ranges.sparkSession
    chunk_indices = (
        f"sequence(bigint({start}) >> {_CHUNK_BITS}, bigint({end}) >> {_CHUNK_BITS})"
    )
    chunks = ranges.selectExpr(
        "*", f"explode(if({start} <= {end}, {chunk_indices}, NULL)) AS _piece"
    )
    chunks = chunks.selectExpr(
        "* EXCEPT (_piece)",
        f"greatest({start}, _piece << {_CHUNK_BITS}) AS _first",
        f"least({end}, ((_piece + 1) << {_CHUNK_BITS}) - 1) AS _last",
    )
    # Set the partition count explicitly, or Spark would coalesce the chunks as they take few bytes.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    partitioned = chunks.repartition(n_partitions, partition_key, "_first")
    return explode_range_bitmasks(partitioned, "_first", "_last").drop(
        "_first", "_last"
    )


def explode_frames(df: DataFrame, mask: str = "frames") -> DataFrame:
    """Explode each row into one row per `frame` set in `mask`."""
    candidate_frames = sequence(
        masks.min_member(mask).cast("int"), masks.max_member(mask).cast("int")
    )
    return df.withColumn("frame", explode(candidate_frames)).filter(
        masks.contains(mask, "frame")
    )
