"""Predict a shape's class from its geometry."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    isnan,
    lit,
    log1p,
    when,
)

from labelyard.functions import boxes
from labelyard.operators.jobs import is_accepted
from labelyard.operators.outlines import filter_valid_points
from labelyard.sources import Source, open_source
from labelyard.storage.scratch import materialize


def _build_features(box: Column) -> Column:
    """Build log area and log aspect ratio features, which are nearly independent within a class.

    Vertex count is excluded: a rare class with zero variance in it would be predicted for every
    outline with that vertex count.
    """
    log_width = log1p(boxes.width(box))
    log_height = log1p(boxes.height(box))
    return array(log_width + log_height, log_width - log_height)


def _with_predicted_class(shapes: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add predicted_class and confidence to `shapes` using a model fitted on `training_data`."""
    predicted_class = lit(None).cast("string")
    confidence = lit(None).cast("double")
    indexer = StringIndexer(inputCol="class", outputCol="label").fit(training_data)
    if indexer.labels:
        model = NaiveBayes(modelType="gaussian", predictionCol="").fit(
            indexer.transform(training_data)
        )
        shapes = model.transform(shapes)
        probabilities = vector_to_array("probability")
        # If all training features are identical, probabilities are NaN: fall back to class priors.
        priors = lit([math.exp(log_prior) for log_prior in model.pi])
        probabilities = when(isnan(probabilities[0]), priors).otherwise(probabilities)
        shapes = shapes.withColumn("chances", probabilities)
        confidence = array_max("chances")
        class_position = array_position("chances", confidence).cast("int")
        predicted_class = element_at(lit(indexer.labels), class_position)
    return shapes.withColumns(
        {"predicted_class": predicted_class, "confidence": confidence}
    )


def class_from_geometry(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a class for each static shape that has valid points and hasn't been accepted yet.

    The model is trained on accepted shapes only, using only their points. A high-confidence
    prediction that differs from the annotated class indicates a likely mislabel.
    """
    tables = open_source(spark, source)
    labelled_shapes = tables.shapes.join(tables.jobs, "job_id").join(
        tables.labels.dropna(), "label_id"
    )
    shapes = materialize(
        filter_valid_points(labelled_shapes).select(
            "shape_id",
            col("name").alias("class"),
            is_accepted().alias("accepted"),
            _build_features(col("box")).alias("features"),
        ),
        "shape-features",
    ).withColumn("features", array_to_vector("features"))
    predictions = _with_predicted_class(
        shapes.filter(~col("accepted")), shapes.filter("accepted")
    )
    return predictions.select("shape_id", "class", "predicted_class", "confidence")
