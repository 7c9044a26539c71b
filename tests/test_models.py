"""Tests that the ML models beat naive baselines on unseen rows and handle scarce training data."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from labelyard import plans
from labelyard.plans.models.rework import (
    build_job_features,
    get_review_outcomes,
    with_rework_risk,
)
from labelyard.sources import open_source
from tests.comparison import connect, run_reference_sql, collect_row_counts
from tests.sources import may_datetime, make_baseline_rows, write_source


def write_source_with_shapes(folder: Path, *shapes: tuple[int, int, str]) -> str:
    """Write the baseline source with the given (job, label, points) tuples as its shapes."""
    rows = [
        (shape_id, job_id, label_id, 0, points)
        for shape_id, (job_id, label_id, points) in enumerate(shapes)
    ]
    return write_source(folder, **make_baseline_rows() | {"engine_labeledshape": rows})


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_classifier_beats_majority_class_baseline(spark, sample, size):
    source = Path(sample).with_name(size)
    [(majority_class,)] = connect(source).sql("""
            SELECT mode(l.name)
            FROM engine_labeledshape s, engine_label l, engine_job j
            WHERE l.id = s.label_id AND j.id = s.job_id AND j.stage = 'acceptance'
        """).fetchall()
    predictions = plans.class_from_geometry(spark, source).toPandas()
    accuracy = (predictions["predicted_class"] == predictions["class"]).mean()
    assert accuracy >= (predictions["class"] == majority_class).mean() + 0.3
    assert (
        predictions["shape_id"].is_unique
        and predictions["confidence"].between(0, 1).all()
    )


def test_identical_points_get_identical_predictions(spark, messy):
    predictions = plans.class_from_geometry(spark, messy)
    shapes = predictions.join(open_source(spark, messy).shapes, "shape_id").toPandas()
    assert shapes["confidence"].between(0, 1).all()
    distinct_counts = shapes.groupby("points")[
        ["predicted_class", "confidence"]
    ].nunique()
    assert (distinct_counts == 1).all(axis=None)


@pytest.mark.parametrize(
    ("accepted", "suggestion"),
    [([], (None, None)), ([(1, 1, "0,0,4,4")], ("car", 1.0))],
)
def test_classifier_handles_little_or_no_training_data(
    spark, tmp_path, accepted, suggestion
):
    source = write_source_with_shapes(
        tmp_path, (2, 2, "0,0,90,9"), (2, 2, "nan"), *accepted
    )
    assert collect_row_counts(plans.class_from_geometry(spark, source)) == Counter(
        [(0, "dog", *suggestion)]
    )


def area_under_curve(jobs) -> float:
    ranks = jobs["risk"].rank()
    is_positive = jobs["reworked"].astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_rework_risk_is_calibrated_and_ranks_training_jobs(spark, sample):
    jobs = plans.job_rework_risk(spark, sample).toPandas()
    reviewed_jobs = jobs.dropna(subset="reworked")
    assert (
        len(jobs) == open_source(spark, sample).jobs.count()
        and len(reviewed_jobs) >= 200
    )
    assert jobs["risk"].between(0, 1).all()
    assert reviewed_jobs["risk"].mean() == pytest.approx(
        reviewed_jobs["reworked"].mean(), abs=0.05
    )
    assert area_under_curve(reviewed_jobs) >= 0.6


def test_rework_risk_ranks_held_out_jobs(spark, sample):
    tables = open_source(spark, Path(sample).with_name("sf0.1"))
    reviewed_jobs = build_job_features(tables).join(
        get_review_outcomes(tables.changes).dropna(), "job_id"
    )
    reviewed_jobs = reviewed_jobs.checkpoint()
    is_holdout = xxhash64("job_id") < 0
    scored = with_rework_risk(
        reviewed_jobs.where(is_holdout), reviewed_jobs.where(~is_holdout)
    )
    assert area_under_curve(scored.select("reworked", "risk").toPandas()) >= 0.6


def test_rework_outcome_uses_only_first_validation(spark, tmp_path):
    stages_by_job = {
        1: ["validation", "validation", "annotation", "validation", "acceptance"],
        2: ["annotation", "validation", "acceptance", "annotation"],
        3: ["validation", None, "annotation"],
    }
    changes = [
        (
            10 * job_id + day,
            "update",
            job_id,
            job_id,
            stage,
            may_datetime(day),
            may_datetime(day),
        )
        for job_id, stages in stages_by_job.items()
        for day, stage in enumerate(stages, start=1)
    ]
    source = write_source(tmp_path, **make_baseline_rows(), job_changes=changes)
    outcomes = plans.job_rework_risk(spark, source).select("job_id", "reworked")
    assert dict(outcomes.collect()) == {1: True, 2: False, 3: None}


def test_job_features_are_invariant_to_segment_offset(spark, tidy, tmp_path):
    shifted_rows = make_baseline_rows() | {
        "engine_segment": [(i, i, 100, 102) for i in (1, 2, 3)]
    }
    baseline, shifted = (
        open_source(spark, path)
        for path in (tidy, write_source(tmp_path, **shifted_rows))
    )
    assert dict(build_job_features(baseline).collect()) == dict(
        build_job_features(shifted).collect()
    )


def test_rework_risk_defaults_to_half_without_outcomes(spark, tidy):
    assert set(collect_row_counts(plans.job_rework_risk(spark, tidy))) == {
        (job_id, None, 0.5) for job_id in (1, 2, 3)
    }


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_size_clusters_summarise_all_boxes(spark, request, name):
    source = request.getfixturevalue(name)
    boxes = run_reference_sql("shape_boxes", source).to_pandas()
    sizes = np.column_stack([boxes.x_max - boxes.x_min, boxes.y_max - boxes.y_min])
    log_sizes = np.log(sizes[(sizes > 0).all(axis=1)])
    clusters = plans.box_size_clusters(spark, source).toPandas().sort_values("cluster")
    centroids = np.log(clusters[["width", "height"]].to_numpy())
    squared_distances = ((log_sizes[:, None] - centroids[None]) ** 2).sum(axis=2)

    assert list(clusters["cluster"]) == list(range(1, 9))
    assert (clusters["width"] * clusters["height"]).is_monotonic_increasing
    assert list(np.bincount(squared_distances.argmin(axis=1))) == list(
        clusters["n_shapes"]
    )
    assert squared_distances.min(axis=1).mean() <= log_sizes.var(axis=0).sum() / 4


def test_one_cluster_per_size_when_few_distinct_sizes(spark, tmp_path):
    outlines = ["0,0,100,100", "5,5,105,105", "0,0,100.01,100", "0,0,2,3", "0,0,0,9"]
    source = write_source_with_shapes(
        tmp_path, *[(1, 1, points) for points in outlines]
    )
    clusters = sorted(plans.box_size_clusters(spark, source).collect())
    assert np.allclose(
        clusters, [(1, 2, 3, 1), (2, 100, 100, 2), (3, 100.01, 100, 1)], rtol=1e-9
    )


@pytest.mark.parametrize(
    "model", [plans.box_size_clusters, plans.class_from_geometry, plans.job_rework_risk]
)
def test_empty_source_returns_no_rows(spark, empty, model):
    assert model(spark, empty).isEmpty()
