"""Predict which jobs will fail validation and need rework."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    min_by,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from labelyard.functions import boxes
from labelyard.operators.annotations import SHAPE, TRACK, all_annotations
from labelyard.operators.changes import build_stage_history
from labelyard.operators.jobs import ACCEPTANCE, ANNOTATION, VALIDATION
from labelyard.sources import Source, Tables, open_source
from labelyard.storage.scratch import materialize

# L2 penalty weight, in training rows: stabilises small samples and is negligible for large ones.
_REGULARIZATION_ROWS = 5.0


def get_review_outcomes(changes: DataFrame) -> DataFrame:
    """Return job_id and `reworked`: whether the job failed its first validation, null if unknown."""
    first_outcome = min_by("next_state", "version")
    reworked = when(first_outcome == ANNOTATION, True).when(
        first_outcome == ACCEPTANCE, False
    )
    validations = build_stage_history(changes).filter(col("state") == VALIDATION)
    return validations.groupBy("job_id").agg(reworked.alias("reworked"))


def build_job_features(tables: Tables) -> DataFrame:
    """Return job_id and a `features` vector of job size and annotation quality metrics.

    Ids, stages and dates are excluded to prevent target leakage. Only the segment's length is
    used, so the features don't depend on its offset within the upload.
    """
    jobs = tables.jobs.join(tables.segments, "segment_id", "left")
    kind, row_count = col("kind"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count))

    annotation_stats = (
        all_annotations(tables)
        .groupBy(
            "job_id",
            kind,
            "frame",
            xxhash64("label_id", "points").alias("content"),
            boxes.is_valid_points(col("points")).alias("readable"),
        )
        .count()
        .groupBy("job_id")
        .agg(
            F.sum(row_count).alias("n_rows"),
            count_rows_where(kind == SHAPE).alias("n_shapes"),
            count_rows_where(kind == TRACK).alias("n_keyframes"),
            F.sum(row_count - 1).alias("n_repeated"),
            count_rows_where(~col("readable")).alias("n_unreadable"),
            (F.max("frame").cast("bigint") - F.min("frame") + 1).alias("n_spanned"),
        )
    )
    track_counts = tables.tracks.groupBy("job_id").agg(count("*").alias("n_tracks"))
    segment_length = greatest(
        col("stop_frame").cast("bigint") - col("start_frame") + 1, lit(0)
    )
    size_features = [
        log1p(zeroifnull(n))
        for n in (segment_length, "n_shapes", "n_tracks", "n_keyframes")
    ]
    quality_features = [
        sqrt(zeroifnull(try_divide(count_col, "n_rows")))
        for count_col in ("n_repeated", "n_unreadable")
    ]
    quality_features.append((zeroifnull("n_spanned") > segment_length).cast("double"))
    return (
        jobs.join(annotation_stats, "job_id", "left")
        .join(track_counts, "job_id", "left")
        .select(
            "job_id",
            array_to_vector(array(*size_features, *quality_features)).alias("features"),
        )
    )


def with_rework_risk(jobs: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add `risk` to `jobs` using a model fitted on `features` and `reworked` in `training_data`."""
    n_train, n_reworked = training_data.agg(count("*"), count_if("reworked")).first()
    if n_reworked in (0, n_train):
        # With fewer than two classes to train on, fall back to the smoothed base rate.
        return jobs.withColumn("risk", lit((n_reworked + 0.5) / (n_train + 1)))
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_ROWS / n_train, tol=1e-4, predictionCol=""
    )
    model = estimator.fit(
        training_data.withColumn("label", col("reworked").cast("double"))
    )
    return model.transform(jobs).withColumn("risk", vector_to_array("probability")[1])


def job_rework_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each job's probability of needing rework after its first validation.

    Reviewing the riskiest jobs first finds poor annotations sooner. A logistic regression is
    trained on the jobs whose outcome, returned as `reworked`, is already in the change feed.
    """
    tables = open_source(spark, source)
    outcomes = get_review_outcomes(tables.changes)
    jobs = materialize(
        build_job_features(tables).join(outcomes, "job_id", "left"), "job-features"
    )
    return with_rework_risk(jobs, jobs.dropna(subset="reworked")).select(
        "job_id", "reworked", "risk"
    )
