"""Find a track's next keyframe using bitmasks instead of sorting all its keyframes.

A track's keyframes are first aggregated into one row of bitmasks per 64-frame word. Within a word,
the next keyframe is the next set bit. The window runs only over these rows, which limits skew: even
a track with a third of all keyframes sends its task at most one narrow row per 64 frames it spans.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last

from labelyard.functions import masks
from labelyard.operators.words import with_word_index


def build_keyframe_masks(keyframes: DataFrame) -> DataFrame:
    """Aggregate keyframes into three frame bitmasks per track_id and word.

    `drawn` marks frames with any keyframe, `keyed` those with a non-null `outside` flag, and
    `shown` those with a keyframe in which the object is visible.
    """
    return (
        with_word_index(keyframes)
        .groupBy("track_id", "word")
        .agg(
            masks.collect_mask("frame").alias("drawn"),
            masks.collect_mask("frame", "outside IS NOT NULL").alias("keyed"),
            masks.collect_mask("frame", "NOT outside").alias("shown"),
        )
    )


def link_words(masks_df: DataFrame) -> DataFrame:
    """Add `first_key` (a word's first keyed frame or null) and `later_key` for `next_keyed_frame`."""
    with_first_key = masks_df.withColumn("first_key", masks.min_member("keyed"))
    return with_first_key.withColumn("later_key", next_non_null(col("first_key")))


def restrict_keyframe_masks(masks_df: DataFrame, mask_col: str) -> DataFrame:
    """Intersect `keyed` and `shown` with the bitmask in `mask_col`, then apply `link_words`."""
    restricted_masks = {
        name: masks.intersect_masks(name, mask_col) for name in ("keyed", "shown")
    }
    return link_words(masks_df.withColumns(restricted_masks))


def _descending_word_window() -> WindowSpec:
    return Window.partitionBy("track_id").orderBy(desc("word"))


def next_non_null(value: Column) -> Column:
    """Return the first non-null `value` among the track's subsequent words."""
    lookahead_window = _descending_word_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return last(value, ignorenulls=True).over(lookahead_window)


def first_keyed_frame() -> Column:
    """Return the track's first keyed frame, or null if it has none."""
    track_window = _descending_word_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.min("first_key").over(track_window)


def next_keyed_frame(frame_col: str) -> Column:
    """Return the track's next keyed frame after `frame_col` (a frame in the row's word), or null."""
    return coalesce(masks.next_after("keyed", frame_col), "later_key")
