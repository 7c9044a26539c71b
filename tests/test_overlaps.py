"""Overlap tests with hand-computed results: one task with jobs on frames 0-2, 2-4 and 4-6."""

import random

import pytest

from labelyard import plans
from tests.comparison import collect_row_counts
from tests.sources import write_source
from tests.test_operators import reference_iou

CAR, DOG = 1, 2
BOX = "0,0,10,10"
NEARLY = "1,0,11,10"
HALF = "0,0,10,5"
ELSEWHERE = "50,50,60,60"


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("overlaps"),
        engine_label=[(CAR, "car"), (DOG, "dog")],
        engine_task=[(1, 32, 1)],
        engine_image=[(frame, 1, frame, f"{frame}.png") for frame in range(7)],
        engine_segment=[(1, 1, 0, 2), (2, 1, 2, 4), (3, 1, 4, 6)],
        engine_job=[
            (1, 1, "annotation", None),
            (2, 2, "acceptance", None),
            (3, 3, None, None),
        ],
        engine_labeledshape=[
            (11, 1, CAR, 2, HALF),
            (12, 1, CAR, 2, ELSEWHERE),
            (13, 1, CAR, 2, "unreadable"),
            (14, 1, CAR, 1, BOX),
            (21, 2, CAR, 2, BOX),
            (22, 2, CAR, 2, NEARLY),
            (23, 2, CAR, 2, "unreadable"),
        ],
        engine_labeledtrack=[(1, 1, DOG), (2, 2, DOG), (3, 3, DOG), (4, 3, CAR)],
        engine_trackedshape=[
            (1, 1, 2, False, BOX),
            (2, 2, 2, False, NEARLY),
            (3, 2, 4, False, ELSEWHERE),
            (4, 3, 4, False, ELSEWHERE),
            (5, 4, 4, False, ELSEWHERE),
        ],
    )


def test_agreement_iou_threshold_is_inclusive(spark, source):
    pairs = set(collect_row_counts(plans.overlap_agreement(spark, source)))
    assert pairs == {(1, 2, 1, 2, 2, 1, 1), (2, 3, 1, 0, 0, 0, 0)}


def test_stitching_is_transitive_across_jobs_within_same_class(spark, source):
    objects = set(collect_row_counts(plans.track_stitching(spark, source)))
    assert objects == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)}
