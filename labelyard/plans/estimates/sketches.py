"""Fast estimates from mergeable sketches, whose size doesn't depend on the number of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from labelyard.functions import boxes
from labelyard.operators.jobs import jobs_with_task
from labelyard.operators.keyed_words import (
    build_keyframe_masks,
    link_words,
    next_keyed_frame,
)
from labelyard.operators.outlines import filter_valid_points
from labelyard.operators.words import explode_frames
from labelyard.sources import Source, open_source

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.00025 of the total row count.
_MAX_TRACKED_JOBS = 12_000

# Halfway between the share that must be reported, 0.001, and the one that must not, 0.0005.
_HEAVY_HITTER_THRESHOLD = 0.00075

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def _quantiles_by_class(
    df: DataFrame, value: Column, count_name: str, quantiles: Mapping[str, float]
) -> DataFrame:
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return df.groupBy(col("name").alias("class")).agg(
        count("*").alias(count_name),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def approx_frames_per_class(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct frame count for each class, per project and across all projects.

    The rollup rows have a null project_id and come from merging the per-project sketches, so the
    static shapes are read once and never shuffled by frame.
    """
    tables = open_source(spark, source)
    frame_sketch = hll_sketch_agg(xxhash64("data_id", "frame"), _HLL_PRECISION)
    return (
        tables.shapes.join(tables.labels.dropna(), "label_id")
        .join(jobs_with_task(tables).dropna(subset=["project_id", "data_id"]), "job_id")
        .groupBy("project_id", col("name").alias("class"))
        .agg(count("*").alias("n_shapes"), frame_sketch.alias("frames"))
        .withColumn("project_id", explode(array("project_id", lit(None))))
        .groupBy("project_id", "class")
        .agg(
            F.sum("n_shapes").alias("n_shapes"),
            hll_sketch_estimate(hll_union_agg("frames")).alias("approx_frames"),
        )
    )


def approx_keyframe_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-class quantiles of the gap in frames between a track's consecutive keyframes.

    The gap is how far an outline is forward-filled, and so how stale the filled tracks can become.
    """
    tables = open_source(spark, source)
    keyframe_masks = link_words(
        build_keyframe_masks(tables.keyframes).withColumn("keyed", col("drawn"))
    )
    labelled_masks = keyframe_masks.join(tables.tracks, "track_id").join(
        tables.labels, "label_id"
    )
    keyframes = explode_frames(labelled_masks, "keyed")
    gap = next_keyed_frame("frame") - col("frame")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return _quantiles_by_class(
        keyframes.filter(gap.isNotNull()), gap, "n_gaps", quantiles
    )


def approx_box_area_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-class box area quantiles, for detecting size outliers among static shapes."""
    tables = open_source(spark, source)
    shapes = filter_valid_points(tables.shapes).join(tables.labels, "label_id")
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return _quantiles_by_class(shapes, boxes.area(col("box")), "n_shapes", quantiles)


def approx_heavy_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: jobs with a large share of all static shapes, which dominate an export.

    Every job with at least 0.1% of the shapes is reported, and none with less than 0.05%. This
    takes a single pass with a frequent-items sketch and no shuffle by job.
    """
    max_items = lit(_MAX_TRACKED_JOBS)
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        open_source(spark, source)
        .shapes.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("job_id"), max_items).alias(
                "sketch"
            ),
            count("*").alias("n_shapes"),
        )
        # Combining zero sketches fails; a constant grouping key skips the combine on empty input.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
            F.sum("n_shapes").alias("n_shapes"),
        )
        .select("n_shapes", inline(frequent_items).alias("job_id", "approx_shapes"))
        .filter(col("approx_shapes") >= _HEAVY_HITTER_THRESHOLD * col("n_shapes"))
        .drop("n_shapes")
    )
