"""Class distribution and co-occurrence reports for the corrected label table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from labelyard.functions import masks
from labelyard.operators.annotations import TRACK
from labelyard.operators.corrected_fill import CorrectedFill
from labelyard.operators.words import explode_frames
from labelyard.sources import Source, open_source

# Bitmasks that share these keys refer to the same images. Each bit represents n_copies images.
_IMAGE_GROUP_KEYS = ["data_id", "word", "n_copies"]


def class_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count labels, tracks and labelled images by project and class to measure class balance.

    `level` is `class`, `project` for a project's subtotal, or `total`. It distinguishes subtotals
    from rows whose project or class is null in the data. Labels are pre-aggregated into frame
    bitmasks, so only those rows are replicated for the subtotals.
    """
    group_keys = ["level", "project_id", "class"]
    track_id = col("track_id")
    null = lit(None)
    levels = stack(
        lit(3),
        *(lit("class"), "project_id", "class"),
        *(lit("project"), "project_id", null),
        *(lit("total"), null, null),
    )
    preaggregated = (
        CorrectedFill.of(open_source(spark, source))
        .counted_words()
        .withColumn("track_id", when(col("kind") == TRACK, col("source_id")))
        .groupBy("project_id", "class", *_IMAGE_GROUP_KEYS, "track_id")
        .agg(bit_or("frames").alias("frames"), F.sum("n_labels").alias("n_labels"))
        .select(
            levels.alias(*group_keys),
            *_IMAGE_GROUP_KEYS,
            "track_id",
            "frames",
            "n_labels",
        )
    )

    # Images are counted in one grouping set, labels and tracks in the other.
    def count_labels_if(condition: Column) -> Column:
        return F.sum(when(isnull("word") & condition, col("n_labels")).otherwise(0))

    grouping_sets = [[*group_keys, *_IMAGE_GROUP_KEYS], [*group_keys, "track_id"]]
    return (
        preaggregated.groupingSets(
            grouping_sets, *group_keys, *_IMAGE_GROUP_KEYS, "track_id"
        )
        .agg(bit_or("frames").alias("frames"), F.sum("n_labels").alias("n_labels"))
        .groupBy(*group_keys)
        .agg(
            count_labels_if(track_id.isNull()).alias("n_shape_labels"),
            count_labels_if(track_id.isNotNull()).alias("n_track_labels"),
            count(track_id).alias("n_tracks"),
            F.sum(bit_count("frames") * col("n_copies")).alias("n_images"),
        )
    )


def _count_class_sets(label_masks: DataFrame) -> DataFrame:
    """Count images per project_id and distinct set of `classes`."""
    classes_per_word = (
        label_masks.groupBy("project_id", *_IMAGE_GROUP_KEYS, "class")
        .agg(bit_or("frames").alias("frames"))
        .groupBy("project_id", *_IMAGE_GROUP_KEYS)
        .agg(
            bit_or("frames").alias("frames"),
            sort_array(collect_list(struct("class", "frames"))).alias("entries"),
        )
    )
    frame_bit = masks.bit_mask("frame")
    frame_entries = F.filter(
        "entries", lambda entry: entry["frames"].bitwiseAND(frame_bit) != 0
    )
    return (
        explode_frames(classes_per_word)
        .groupBy("project_id", frame_entries["class"].alias("classes"))
        .agg(F.sum("n_copies").alias("n_images"))
    )


def class_cooccurrence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute image co-occurrence counts and lift for pairs of classes in each project.

    A lift of 1 means that two classes are independent. Pairs are generated once per distinct set of
    classes, not per image or label. Array and window sizes are bounded by the number of classes or
    class pairs, which doesn't grow with annotation volume.
    """
    label_masks = CorrectedFill.of(open_source(spark, source)).counted_words()
    # Null represents "any class", so the same aggregation also yields the marginal totals for lift.
    class_or_any = explode(array_append("classes", lit(None).cast("string")))
    counts = (
        _count_class_sets(
            label_masks.filter(isnotnull("project_id") & isnotnull("class"))
        )
        .withColumn("class_a", class_or_any)
        .withColumn("class_b", class_or_any)
        .groupBy("project_id", "class_a", "class_b")
        .agg(F.sum("n_images").alias("n_images"))
    )

    def get_total(*class_cols: str) -> Column:
        return (
            F.max("n_images")
            .over(Window.partitionBy("project_id", *class_cols))
            .cast("double")
        )

    lift = col("n_images") * get_total() / (get_total("class_a") * get_total("class_b"))
    return counts.withColumn("lift", lift).filter(col("class_a") < col("class_b"))
