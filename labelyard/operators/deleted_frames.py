"""Parse the frames that annotators deleted from each upload, stored as comma-separated text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    explode,
    inline,
    sort_array,
    split,
    transform,
    when,
)

from labelyard.functions import masks
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.operators.words import with_word_index


def parse_frame(text: Column) -> Column:
    """Parse a frame number in canonical decimal form; null for `05`, ` 5`, `+5` or `None`."""
    frame = text.try_cast("int")
    return when(frame.cast("string") == text, frame)


def explode_deleted_frames(uploads: DataFrame, trim: bool) -> DataFrame:
    """Return data_id and frame for each valid frame number in the uploads' `deleted_frames`.

    Without `trim`, the second element of `2, 5` is invalid and is dropped.
    """
    element = F.trim("element") if trim else col("element")
    return (
        uploads.select(
            "data_id", explode(split("deleted_frames", ",")).alias("element")
        )
        .select("data_id", parse_frame(element).alias("frame"))
        .filter(col("frame").isNotNull())
    )


def find_deleted_runs(
    uploads: DataFrame, min_frame: int = -(2**31), max_frame: int = 2**31 - 1
) -> DataFrame:
    """Return data_id, first_frame and last_frame of each run of deleted frames within the bounds.

    List elements are trimmed. Each list is stored in a single row, so no shuffle is needed.
    """
    parsed_frames = transform(
        split("deleted_frames", ","), lambda text: parse_frame(F.trim(text))
    )
    sorted_frames = sort_array(
        F.filter(parsed_frames, lambda frame: frame.between(min_frame, max_frame))
    )
    # Gaps and islands: a run starts where frame - 1 is absent and ends where frame + 1 is absent.
    starts = array_except("named", transform("named", lambda frame: frame + 1))
    ends = array_except("named", transform("named", lambda frame: frame - 1))
    runs = arrays_zip(starts.alias("first_frame"), ends.alias("last_frame"))
    frame_lists = uploads.select(
        "data_id", sorted_frames.cast("array<bigint>").alias("named")
    )
    return frame_lists.select("data_id", inline(runs))


@dataclass(frozen=True)
class DeletedFrames:
    """Lookup table with one `deleted` bitmask per data_id and word that has deleted frames."""

    words: DataFrame

    @classmethod
    def of(cls, uploads: DataFrame, trim: bool = True) -> "DeletedFrames":
        """Build the lookup from `uploads`, parsing the lists with `explode_deleted_frames`."""
        deleted_mask = masks.collect_mask("frame").alias("deleted")
        masks_df = (
            with_word_index(explode_deleted_frames(uploads, trim))
            .groupBy("data_id", "word")
            .agg(deleted_mask)
        )
        return cls(prepare_skew_join_lookup(masks_df, "word"))

    def beside(self, df: DataFrame) -> DataFrame:
        """Left join the `deleted` bitmask on data_id and word; null if nothing is deleted."""
        return df.join(self.words, ["data_id", "word"], "left")

    def flag(self, df: DataFrame, frame_col: str = "frame") -> DataFrame:
        """Add a `deleted` flag for whether the row's frame is deleted in its upload. Never null."""
        is_deleted = masks.contains("deleted", frame_col).eqNullSafe(True)
        return self.beside(with_word_index(df, frame_col)).withColumn(
            "deleted", is_deleted
        )
