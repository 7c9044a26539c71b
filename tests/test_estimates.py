"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from labelyard import plans
from labelyard.definitions import build_query
from tests.comparison import connect
from tests.sources import write_source


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    df, exact: dict[str, list], quantiles: list[float], error: float
) -> None:
    rows = df.collect()
    assert len(rows) == len(exact)
    for name, count, *estimates in rows:
        values = np.array(exact[name])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + error
            assert (values <= estimate).mean() >= quantile - error


def test_box_area_quantiles(spark, source):
    areas = connect(source).sql(f"""
        SELECT l.name, list(b.area)
        FROM ({build_query("shape_boxes")}) b
        JOIN engine_labeledshape s ON s.id = b.shape_id
        JOIN engine_label l ON l.id = s.label_id
        WHERE b.status = 'ok'
        GROUP BY l.name
    """)
    result_df = plans.approx_box_area_quantiles(spark, source)
    assert_quantiles(result_df, dict(areas.fetchall()), [0.05, 0.5, 0.95], error=0.01)


def test_keyframe_gaps(spark, source):
    gaps = connect(source).sql("""
        WITH gaps AS (
            SELECT track_id, frame - lag(frame) OVER (PARTITION BY track_id ORDER BY frame) AS gap
            FROM (SELECT DISTINCT track_id, frame::BIGINT AS frame FROM engine_trackedshape)
        )
        SELECT l.name, list(gap)
        FROM gaps
        JOIN engine_labeledtrack t ON t.id = track_id
        JOIN engine_label l ON l.id = t.label_id
        WHERE gap IS NOT NULL
        GROUP BY l.name
    """)
    result_df = plans.approx_keyframe_gaps(spark, source)
    assert_quantiles(result_df, dict(gaps.fetchall()), [0.5, 0.9, 0.99], error=0.005)


def test_frames_per_class(spark, source):
    counts = connect(source).sql("""
        SELECT t.project_id, l.name, count(*), count(DISTINCT (t.data_id, x.frame))
        FROM engine_labeledshape x
        JOIN engine_label l ON l.id = x.label_id
        JOIN engine_job j ON j.id = x.job_id
        JOIN engine_segment s ON s.id = j.segment_id
        JOIN engine_task t ON t.id = s.task_id
        WHERE t.project_id IS NOT NULL AND t.data_id IS NOT NULL AND l.name IS NOT NULL
        GROUP BY l.name, ROLLUP (t.project_id)
    """)
    exact = {row[:2]: row[2:] for row in counts.fetchall()}
    rows = plans.approx_frames_per_class(spark, source).collect()
    assert len(rows) == len(exact)
    for project_id, name, n_shapes, estimate in rows:
        exact_shapes, exact_frames = exact[project_id, name]
        assert n_shapes == exact_shapes
        assert abs(estimate - exact_frames) <= max(3, 0.05 * exact_frames)


def assert_heavy_hitter_jobs(spark, source: str) -> None:
    counts = connect(source).sql(
        "SELECT job_id, count(*) FROM engine_labeledshape GROUP BY job_id"
    )
    exact = dict(counts.fetchall())
    total = sum(exact.values())
    estimates = dict(plans.approx_heavy_jobs(spark, source).collect())
    assert {job_id for job_id, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for job_id, estimate in estimates.items():
        assert exact[job_id] >= 0.0005 * total >= abs(estimate - exact[job_id])


def test_heavy_hitter_jobs(spark, source):
    assert_heavy_hitter_jobs(spark, source)


def test_heavy_hitter_jobs_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    job_ids = np.random.default_rng(0).zipf(1.1, 200_000).tolist()
    shapes = [(shape_id, job_id, 1, 0, None) for shape_id, job_id in enumerate(job_ids)]
    assert len(set(job_ids)) > 50_000
    assert_heavy_hitter_jobs(spark, write_source(tmp_path, engine_labeledshape=shapes))
