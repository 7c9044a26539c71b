"""Audits for uploads whose image lists or file names make the exports reference the wrong image."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from labelyard.operators.components import connected_components
from labelyard.operators.images import with_list_position
from labelyard.operators.relations import prepare_skew_join_lookup
from labelyard.sources import Source, open_source


def _filter_named_images(images: DataFrame) -> DataFrame:
    return images.filter(col("data_id").isNotNull() & (col("path") != ""))


def shifted_image_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Find images whose position in their upload's list differs from their frame number.

    A missing or duplicate frame shifts all later images. The legacy fill looks up paths by
    position, so a label forward-filled to such a frame gets the image in lookup_id and lookup_path.
    """
    indexed_images = with_list_position(open_source(spark, source).images)
    position_lookup = indexed_images.select(
        "data_id",
        col("pos").alias("wanted_pos"),
        col("image_id").alias("lookup_id"),
        col("path").alias("lookup_path"),
    )
    return (
        indexed_images.filter(col("pos") != col("frame"))
        .withColumn("wanted_pos", col("frame").cast("bigint"))
        .join(position_lookup, ["data_id", "wanted_pos"], "left")
        .select(
            "image_id", "data_id", "frame", "pos", "path", "lookup_id", "lookup_path"
        )
    )


def file_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find file names that are shared by multiple uploads and so are ambiguous in the exports."""
    return (
        _filter_named_images(open_source(spark, source).images)
        .groupBy("path")
        .agg(
            count_distinct("data_id").alias("n_uploads"),
            count("*").alias("n_images"),
            F.min("data_id").alias("first_data_id"),
        )
        .filter(col("n_uploads") > 1)
    )


def upload_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group the uploads whose labels are mixed in the exports because they share file names.

    Grouping is transitive. family_id is the minimum data_id in the connected component.
    """
    images = open_source(spark, source).images
    # Linking each upload to the first one with the name takes one edge per image, not all pairs.
    shared_names = (
        _filter_named_images(images)
        .groupBy("path")
        .agg(F.min("data_id").alias("first"), F.max("data_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    edges = (
        _filter_named_images(images)
        .join(prepare_skew_join_lookup(shared_names, "path"), "path")
        .select("data_id", "first")
    )
    uploads = images.select("data_id").dropna().distinct()
    return connected_components(uploads, edges).toDF(
        "data_id", "family_id", "n_uploads"
    )
