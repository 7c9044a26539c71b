"""Audit for inconsistently spelled class names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, zeroifnull

from labelyard.functions.names import normalize_name
from labelyard.sources import Source, open_source


def class_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map label names differing only in case, spacing or Unicode form to the most used spelling.

    The exports keep every spelling, which splits one class into several. n_uses counts a label's
    static shapes and tracks. Ties are broken by ascending code point order.
    """
    tables = open_source(spark, source)
    label_usages = tables.shapes.select("label_id").union(
        tables.tracks.select("label_id")
    )
    # The windows run over the label table, which doesn't grow with the annotations.
    usage_window = Window.partitionBy("folded").orderBy(desc("spelling_uses"), "name")
    return (
        tables.labels.dropna(subset="name")
        .withColumn("folded", normalize_name(col("name")))
        .join(label_usages.groupBy("label_id").count(), "label_id", "left")
        .withColumn("n_uses", zeroifnull("count"))
        .withColumn("spelling_uses", F.sum("n_uses").over(Window.partitionBy("name")))
        .withColumn("preferred_name", first("name").over(usage_window))
        .select("label_id", "name", "folded", "n_uses", "preferred_name")
    )
