"""Test the reports against hand-computed results for a small dataset.

Job 1 covers frames 0 to 7 of upload 1, and job 2 covers frames 6 to 9. The upload marks frames 3
and 4 as deleted, but the legacy parser misses frame 4 because of a leading space. Frame 5 has no
image, so each later image's list position is one less than its frame number. Job 3 uses upload 2
and is quarantined.

    frame     0  1  2  3  4  5  6  7  8  9
    track 1      A     .  .        x           (job 1; x is the closing keyframe)
    track 2         B  x  .                    (job 1; closed on a deleted frame)
    track 3                           A        (job 2)
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from labelyard.cli import JOBS
from labelyard.functions.csv_text import HEADER
from tests.comparison import collect_row_counts
from tests.sources import may_datetime, write_source

A, B = "0,0,10,10", "20,0,30,10"
FEB_1, FEB_3, FEB_4 = (date(2024, 2, day) for day in (1, 3, 4))


def may_date(day: int) -> date:
    return may_datetime(day).date()


ROWS = {
    "engine_project": [(32, "yard"), (40, None)],
    "engine_label": [(1, "car"), (2, "dog"), (3, " Car "), (4, None)],
    "engine_task": [(1, 32, 1), (2, 32, 2), (3, None, 8)],
    "engine_data": [(1, "3, 4,07,3,x"), (2, None), (3, "9,0,1")],
    "engine_segment": [
        (1, 1, 0, 7),
        (2, 1, 6, 9),
        (3, 2, 0, 1),
        (5, 2, 4, 4),
        (6, 2, 3, 2),
    ],
    "engine_job": [
        (1, 1, "acceptance", may_datetime(27)),
        (2, 2, "Acceptance", None),
        (3, 3, "acceptance", may_datetime(29)),
        (4, 9, "acceptance", may_datetime(28)),
    ],
    "engine_image": [
        *[(10 + frame, 1, frame, f"{frame}.png") for frame in (0, 1, 2, 3, 4, 6, 7, 8)],
        *[(20, 2, 0, "0.png"), (21, 2, 1, ""), (30, 3, 0, ""), (40, None, 5, "1.png")],
    ],
    "engine_labeledshape": [
        (1, 1, 1, 6, A),
        (2, 2, 1, 6, A),
        (3, 2, 4, 8, None),
        (4, 2, 4, 8, None),
        (5, 1, 1, 4, B),
        (6, 3, 3, 2, A),
        (7, 77, 88, 0, A),
    ],
    "engine_labeledtrack": [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 3, 1)],
    "engine_trackedshape": [
        (1, 1, 1, False, A),
        (2, 1, 6, True, B),
        (3, 1, 6, None, B),
        (4, 2, 2, False, B),
        (5, 2, 2, False, B),
        (6, 2, 3, True, B),
        (7, 3, 7, False, A),
        (8, 3, 12, False, B),
        (9, 4, 1, True, A),
        (10, 4, 1, False, A),
        (11, 99, 0, False, A),
    ],
    "job_changes": [
        (1, "insert", 1, 1, "annotation", may_datetime(1), may_datetime(1)),
        (2, "update", 1, 1, "annotation", may_datetime(1, 5), may_datetime(4)),
        (4, "update", 1, 1, "acceptance", may_datetime(1, 6), may_datetime(2)),
        (4, "update", 1, 1, "acceptance", may_datetime(1, 6), may_datetime(2)),
        (3, "update", 1, 1, "validation", may_datetime(1, 6), may_datetime(3)),
        (5, "update", 8, 8, "acceptance", may_datetime(2, 12), may_datetime(2, 23, 59)),
        (6, "delete", 8, 8, None, may_datetime(4), may_datetime(9)),
    ],
    "warehouse_lines": [
        (1, "validated_20240201.csv", HEADER),
        (2, "validated_20240201.csv", "0,a,,1"),
        (3, "validated_20240201.csv", "1,b,car,1"),
        (4, "validated_20240203.csv", "0,b,car,1"),
        (5, "validated_20240203.csv", "1,b,car,1"),
        (6, "validated_20240204.csv", '0,a,"",1'),
        (7, "all_labels.csv", "0,c,car,1"),
    ],
}

EXPECTED = {
    "job_selection": [
        (1, 1, 32, True, True, True, True),
        (2, 1, 32, True, False, False, False),
        (3, 2, 32, True, True, False, False),
        (4, None, None, False, False, True, False),
    ],
    # Job 2's car label is excluded because it also appears in accepted job 1.
    "unvalidated_labels": [("8.png", None, None, 2), ("7.png", "dog", A, 1)],
    "export_read_back": [
        (layout, *label)
        for layout in ("validated", "all")
        for label in [
            *[("6.png", "car", A), ("8.png", None, None)] * 2,
            ("4.png", "car", B),
        ]
    ],
    "warehouse_day_diff": [
        (FEB_3, "a", None, "1", FEB_1, 1, 0),
        (FEB_3, "b", "car", "1", FEB_1, 1, 2),
        (FEB_4, "a", None, "1", FEB_3, 0, 1),
        (FEB_4, "b", "car", "1", FEB_3, 2, 0),
    ],
    "warehouse_label_history": [
        ("a", None, "1", FEB_1, FEB_1, 1, False),
        ("a", None, "1", FEB_4, FEB_4, 1, True),
        ("b", "car", "1", FEB_1, FEB_3, 2, False),
    ],
    "track_keyframes": [
        (1, 1, "1.png", "car", 1, A, False, 1),
        (1, 2, "2.png", "dog", 2, B, False, 2),
        (1, 3, "2.png", "dog", 2, B, False, 2),
        (1, 4, "3.png", "dog", 2, B, True, 3),
        (1, 5, "6.png", "car", 1, B, True, 6),
        (1, 6, "6.png", "car", 1, B, None, 6),
        (2, 1, "7.png", "dog", 3, A, False, 7),
        (3, 1, "", "car", 4, A, True, 1),
        (3, 2, "", "car", 4, A, False, 1),
    ],
    "frame_groups": [
        (1, 1, 1, (1,), ()),
        (1, 2, 2, (2,), ()),
        (1, 3, 1, (), (2,)),
        (1, 6, 2, (), (1,)),
        (2, 7, 1, (3,), ()),
        (2, 12, 1, (3,), ()),
        (3, 1, 2, (4,), (4,)),
    ],
    "deleted_frame_runs": [(1, 3, 4, 2), (3, 0, 1, 2), (3, 9, 9, 1)],
    "keyframe_intervals": [
        (1, 1, 1, 5, True, 3),
        (1, 1, 6, 7, False, 2),
        (1, 2, 2, 7, True, 4),
        (2, 3, 7, 9, True, 3),
        (3, 4, 1, 1, True, 1),
    ],
    "unclosed_tracks": [(2, 1, 2, 3, True), (3, 2, 7, 2, False)],
    # In job 1, both fills emit frames 1 and 2. The legacy fill also emits frames 4 and 5 of track 1
    # and 3 to 7 of track 2, the last two with incorrect paths. Job 2 has an empty legacy range.
    "fill_mode_diff": [(1, 3, 7, 2), (2, 1, 0, 1), (3, 0, 0, 1)],
    "track_row_origins": [(1, 2, 7, 1, 0, 1), (2, 0, 0, 1, 0, 0)],
    "segment_bounds": [
        (1, 0, 7, 0, 7, 0, 0, None),
        (2, 6, 9, 6, 3, 4, 0, None),
        (3, 0, 1, None, None, 2, 0, "null_deleted_frames"),
    ],
    "image_paths": [
        *[(1, pos, 10 + pos, f"{pos}.png", True) for pos in (1, 2, 4)],
        *[(1, pos, 11 + pos, f"{pos + 1}.png", False) for pos in (5, 6, 7)],
    ],
    "keyframe_roles": [
        (1, 1, 1, 1, "drawn", False, 6),
        (1, 1, 2, 6, "closing", False, None),
        (1, 1, 3, 6, "ignored", False, None),
        (1, 2, 4, 2, "drawn", False, None),
        (1, 2, 5, 2, "drawn", False, None),
        (1, 2, 6, 3, "stray", False, None),
        (2, 3, 7, 7, "stray", False, None),
        (2, 3, 8, 12, "no_image", False, None),
        (3, 4, 9, 1, "quarantined", False, None),
        (3, 4, 10, 1, "quarantined", False, None),
        (None, 99, 11, 0, "no_track", False, None),
    ],
    "image_label_sets": [
        *[(10, "0.png", 0, ()), (13, "3.png", 0, ()), (14, "4.png", 0, ())],
        *[(20, "0.png", 0, ()), (30, "", 0, ()), (40, "1.png", 0, ())],
        (11, "1.png", 1, (("track", 1, "car", A),)),
        (12, "2.png", 2, (("track", 1, "car", A), ("track", 2, "dog", B))),
        (
            16,
            "6.png",
            3,
            (("shape", 1, "car", A), ("shape", 2, "car", A), ("track", 2, "dog", B)),
        ),
        (17, "7.png", 2, (("track", 2, "dog", B), ("track", 3, "dog", A))),
        (
            18,
            "8.png",
            3,
            (*[("shape", n, None, None) for n in (3, 4)], ("track", 3, "dog", A)),
        ),
        (21, "", 1, (("track", 4, "car", A),)),
    ],
    "job_coverage": [(1, 6, 4, 6, 4 / 6), (2, 4, 3, 5, 0.75), (3, 2, 1, 1, 0.5)],
    "unlabelled_frame_runs": [(1, 0, 0, 1), (1, 5, 5, 1), (2, 9, 9, 1), (3, 0, 0, 1)],
    "class_cooccurrence": [(32, "car", "dog", 2, 2 * 6 / (4 * 4))],
    "busiest_images": [
        (32, 1, 16, "6.png", 3, 1),
        (32, 2, 18, "8.png", 3, 1),
        (32, 3, 12, "2.png", 2, 2),
        (32, 4, 17, "7.png", 2, 2),
        (32, 5, 11, "1.png", 1, 1),
        (32, 6, 21, "", 1, 1),
    ],
    "accepted_labels_by_day": [
        (32, may_date(27), 1, 6, 6, 6),
        (32, may_date(28), 0, 0, 6, 6),
        (32, may_date(29), 1, 1, 7, 7),
    ],
    "orphan_rows": [
        ("engine_task", "data_id", 3, 8),
        ("engine_job", "segment_id", 4, 9),
        ("engine_labeledshape", "job_id", 7, 77),
        ("engine_labeledshape", "label_id", 7, 88),
        ("engine_trackedshape", "track_id", 11, 99),
    ],
    "export_loss_report": [
        ("shape", 32, "resolved", 5, 5),
        ("shape", 32, "no_image", 1, 0),
        ("shape", None, "no_job", 1, 0),
        ("track", 32, "resolved", 9, 9),
        ("track", 32, "no_image", 1, 0),
        ("track", None, "no_track", 1, 0),
    ],
    "dead_frame_annotations": [
        ("shape", 5, 1, 4, "deleted"),
        ("shape", 6, 3, 2, "out_of_range"),
        ("track", 6, 1, 3, "deleted"),
        ("track", 8, 2, 12, "out_of_range"),
    ],
    "keyframe_conflicts": [
        (1, 6, 2, 2, 3, "content"),
        (2, 2, 2, 1, 5, "repeat"),
        (4, 1, 2, 2, 10, "visibility"),
    ],
    "repeated_shapes": [(3, 2, 4, 8, None, 4, 2)],
    "shifted_image_paths": [
        (16, 1, 6, 5, "6.png", 17, "7.png"),
        (17, 1, 7, 6, "7.png", 18, "8.png"),
        (18, 1, 8, 7, "8.png", None, None),
    ],
    "segment_coverage": [
        *[(1, 0, 5, 1), (1, 6, 7, 2), (1, 8, 9, 1)],
        *[(2, 0, 1, 1), (2, 2, 3, 0), (2, 4, 4, 1)],
    ],
    "file_name_collisions": [("0.png", 2, 2, 1)],
    "upload_families": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "class_name_variants": [
        (1, "car", "car", 5, "car"),
        (2, "dog", "dog", 2, "dog"),
        (3, " Car ", "car", 1, "car"),
    ],
    "review_progress": [
        (32, "yard", 0, 0, 2, 1, 14, 10 / 14),
        (40, None, 0, 0, 0, 0, 0, None),
    ],
    # Changes 3 and 4 have the same event time, so job 1's validation stage has zero duration.
    "job_stage_history": [
        (1, 1, "annotation", may_datetime(1), may_datetime(1, 6), 2),
        (1, 2, "validation", may_datetime(1, 6), may_datetime(1, 6), 1),
        (1, 3, "acceptance", may_datetime(1, 6), None, 1),
        (8, 1, "acceptance", may_datetime(2, 12), may_datetime(4), 1),
        (8, 2, "deleted", may_datetime(4), None, 1),
    ],
    "stage_transitions": [
        (32, "annotation", "validation", 1, 1, 6.0, 6.0),
        (32, "validation", "acceptance", 1, 1, 0.0, 0.0),
        (None, "acceptance", "deleted", 1, 1, 36.0, 36.0),
    ],
    "daily_stage_backlog": [
        (may_date(day), "acceptance", n_jobs)
        for day, n_jobs in enumerate([1, 2, 2, 1], 1)
    ],
    "missed_increment_changes": [(1, may_date(2), 4, 0)],
    "stale_carry_spans": [(3, 7, 12, 0.0)],
    # Track 1 is interpolated towards its closing keyframe. The others have no valid later keyframe.
    "track_interpolation": [
        (track_id, frame, x_min, 0.0, x_min + 10, 10.0)
        for track_id, x_min_by_frame in {
            1: {1: 0.0, 2: 4.0, 5: 16.0},
            2: dict.fromkeys([2, 5, 6, 7], 20.0),
            3: dict.fromkeys([7, 8, 9], 0.0),
            4: {1: 0.0},
        }.items()
        for frame, x_min in x_min_by_frame.items()
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("worked"), **ROWS)
    with ThreadPoolExecutor(max_workers=6) as pool:
        runners = {
            name: lambda job=JOBS[name]: collect_row_counts(job(spark, source))
            for name in EXPECTED
        }
        return {name: pool.submit(runner) for name, runner in runners.items()}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == Counter(EXPECTED[name])


def test_diagnostic_reports_are_consistent_with_legacy_fill_output(spark, messy):
    job_names = (
        "track_fill",
        "job_integrity",
        "keyframe_roles",
        "image_paths",
        "segment_bounds",
    )
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda name: JOBS[name](spark, messy).collect(), job_names)
    filled_rows, faults, roles, paths, bounds = results
    faults = dict(faults)
    exported_keys = {(row.track_id, row.frame) for row in filled_rows}
    keyframe_keys = {
        (row.track_id, row.frame) for row in roles if row.role in ("drawn", "stray")
    }
    forward_filled = {
        (r.job_id, r.frame, r.path)
        for r in filled_rows
        if (r.track_id, r.frame) not in keyframe_keys
    }
    ranges = {row.job_id: (row.range_start, row.range_stop) for row in bounds}

    assert keyframe_keys and keyframe_keys <= exported_keys
    assert all((row.role == "quarantined") == (row.job_id in faults) for row in roles)
    assert forward_filled and forward_filled <= {
        (row.job_id, row.pos, row.path) for row in paths
    }
    assert not any(row.job_id in faults or row.pos == 0 for row in paths)
    assert all(
        ranges[job_id][0] <= frame <= ranges[job_id][1]
        for job_id, frame, _ in forward_filled
    )
    assert all(row.reason == faults.get(row.job_id) for row in bounds)
