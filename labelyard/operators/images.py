"""Look up images by frame, by frame bitmask or by position within an upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from labelyard.functions import masks
from labelyard.operators.ordered import (
    AnyWindow,
    add_slice_offsets,
    apply_ordered_window,
    position_bucket,
)
from labelyard.operators.words import with_word_index

# Bitmasks are joined to images in blocks of 2^3 frames. Larger blocks mean fewer rows to shuffle,
# but more candidate images to check per row.
_BLOCK_BITS = 3


def on_images(df: DataFrame, images: DataFrame) -> DataFrame:
    """Join rows to images on data_id and frame."""
    return df.join(images, ["data_id", "frame"])


def _explode_blocks(masks_df: DataFrame) -> DataFrame:
    """Explode each row into one row per `_block` in which its `frames` bitmask has a set bit."""
    size = 2**_BLOCK_BITS
    offsets = expr(f"explode(sequence(0, {masks.WORD_SIZE - 1}, {size}))")
    return (
        masks_df.withColumn("_offset", offsets)
        .filter(f"(shiftright(frames, _offset) & {2**size - 1}) != 0")
        .withColumn(
            "_block", expr(f"(word * {masks.WORD_SIZE} + _offset) >> {_BLOCK_BITS}")
        )
        .drop("word", "_offset")
    )


def join_images_by_mask(
    masks_df: DataFrame,
    images: DataFrame,
    *conditions: Column,
    keep_bare: bool = False,
    owner: str = "data_id",
) -> DataFrame:
    """Join each row to every image with the same `owner` whose frame is in its `frames` bitmask.

    A label is shuffled once per block of frames and only fans out to one row per frame in the join.
    Pairs must also satisfy the `conditions`. With `keep_bare`, unmatched images are retained. The
    join keys are `owner` and `block`.
    """
    blocks = _explode_blocks(masks_df).withColumnRenamed(owner, "_owner")
    images = images.withColumn("block", expr(f"bigint(frame) >> {_BLOCK_BITS}"))
    join_conditions = [
        expr(f"{owner} = _owner AND block = _block"),
        masks.contains("frames", "frame"),
    ]
    join_conditions += conditions
    # A sort-merge join buffers its right side per key, and a block has few images but many rows.
    joined = (
        images.join(blocks, join_conditions, "left")
        if keep_bare
        else blocks.join(images, join_conditions)
    )
    return joined.drop("_owner", "_block", "frames")


def count_images(images: DataFrame) -> DataFrame:
    """Return a `pictured` bitmask of the frames with `n_copies` images, per data_id and word."""
    return (
        with_word_index(
            images.groupBy("data_id", "frame").agg(count("*").alias("n_copies"))
        )
        .groupBy("data_id", "word", "n_copies")
        .agg(masks.collect_mask("frame").alias("pictured"))
    )


def with_list_position(
    images: DataFrame, image_counts: DataFrame | None = None
) -> DataFrame:
    """Add `pos`, the image's zero-based position in its upload by frame and ID, and `is_copy`.

    The position equals the frame only if the upload has each frame exactly once. `is_copy` flags
    duplicates of an earlier image's frame and path. Images with a null data_id are dropped. Pass
    `image_counts` (n_images per data_id and word) to avoid rescanning the images to count them.
    """

    def number_and_flag_duplicates(window: AnyWindow, df: DataFrame) -> DataFrame:
        numbered = window.sum_before(df, "pos", lit(1))
        return window.mark_repeats(numbered, "is_copy", ["frame", "path"])

    # Bucket long uploads by frame range. `apply_ordered_window` handles skew from hot frames.
    keys = ["data_id", "stretch"]
    images = images.filter("data_id IS NOT NULL").withColumn(
        "stretch", position_bucket("frame")
    )
    if image_counts is None:
        bucket_sizes = images.groupBy(*keys).count()
    else:
        frame_bucket = position_bucket(expr(f"int(word * {masks.WORD_SIZE})")).alias(
            "stretch"
        )
        bucket_sizes = image_counts.groupBy("data_id", frame_bucket).agg(
            F.sum("n_images").alias("count")
        )
    numbered = apply_ordered_window(
        images, keys, ["frame", "image_id"], number_and_flag_duplicates, bucket_sizes
    )
    totals = bucket_sizes.withColumnRenamed("count", "pos")
    return add_slice_offsets(numbered, totals, ["data_id"], "stretch", "pos")
