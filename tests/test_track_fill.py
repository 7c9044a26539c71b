"""Test legacy and corrected track fills against hand-computed cases and a reference implementation."""

from collections import Counter, defaultdict
from dataclasses import dataclass

import pytest

from labelyard import plans
from tests.comparison import collect_row_counts
from tests.sources import Rows, make_messy_rows, make_baseline_rows, write_source

OUTSIDE_FLAGS = {"": False, "!": True, "?": None}


@dataclass(frozen=True)
class Case:
    """Inputs and expected fill results for a job with a single track.

    In the track notation, `3A` means frame 3 has points A. The `outside` flag is false by default,
    true with a `!` suffix and null with a `?` suffix.
    """

    segment: tuple[int, int]
    deleted: str | None
    keyframes: str
    legacy: str
    corrected: str
    fault: str | None = None
    n_images: int = 200


CASES = {
    "ends where the object leaves": Case((0, 6), "", "1A 4X!", "1A 2A 3A", "1A 2A 3A"),
    "comes back": Case((0, 5), "", "0A 2X! 4B", "0A 1A 4B 5B", "0A 1A 4B 5B"),
    "keyframe on deleted frame": Case(
        (0, 6), "3", "2A 3B", "2A 3B 4A 5A 6A", "2A 4A 5A 6A"
    ),
    "closed on deleted frame": Case((0, 6), "4", "3A 4X!", "3A 4X! 5A 6A", "3A 5A 6A"),
    "seeded from deleted frame 0": Case((0, 3), "0", "0A!", "0A! 1A! 2A! 3A!", ""),
    "seeded from the frame before": Case(
        (2, 6), "", "1A 4B", "1A 2A 3A 4B", "4B 5B 6B"
    ),
    "deleted start seeds from 0": Case((2, 6), "2", "0A 1B", "0A 1B 3A 4A", ""),
    "range cut short": Case((2, 6), "", "2A 5B 6X!", "2A 3A 4A 5B 6X!", "2A 3A 4A 5B"),
    "range empty": Case((5, 8), "", "5A 7X!", "5A 7X!", "5A 6A"),
    "copies on frame 0": Case((0, 2), "", "0A 0A", "0A 0A 1A 2A", "0A 1A 2A"),
    "copies elsewhere": Case((0, 2), "", "1A 1A", "1A 2A", "1A 2A"),
    "unknown flag": Case((0, 3), "", "1A 2N?", "1A 2A 3A", "1A 2A 3A"),
    "space in the list": Case(
        (0, 6), "2, 5", "1A 2B 5C", "1A 2B 3A 4A 5C 6C", "1A 3A 4A 6A"
    ),
    "two outlines at once": Case((0, 4), "", "1A 1B 3X!", "1A 1B 2A 2B", "1A 1B 2A 2B"),
    "both there and gone": Case((0, 2), "", "1A 1X!", "1A 2A", "1A 2A"),
    "across words": Case(
        (0, 199), "64", "62A 66X! 198B", *["62A 63A 65A 198B 199B"] * 2
    ),
    "null list": Case((0, 1), None, "0A", "", "0A 1A", fault="null_deleted_frames"),
    "too few images": Case(
        (0, 3), "", "1A", "", "1A 2A 3A", fault="short_paths", n_images=3
    ),
    "closed in time": Case((0, 3), "", "1A 2X!", "1A", "1A", n_images=3),
    "missing image deleted": Case((0, 3), "3", "1A", "1A 2A", "1A 2A", n_images=3),
}
JOB_IDS = {name: job_id for job_id, name in enumerate(CASES, start=1)}


def parse_track_notation(notation: str) -> list[tuple]:
    """Parse track notation into (frame, outside, points) tuples."""
    tokens = [
        (token.rstrip("!?"), token[len(token.rstrip("!?")) :])
        for token in notation.split()
    ]
    return [(int(shape[:-1]), OUTSIDE_FLAGS[flag], shape[-1]) for shape, flag in tokens]


def group_by_job(df) -> dict[int, list]:
    grouped = defaultdict(list)
    for row in df.collect():
        grouped[row.job_id].append(row)
    return grouped


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = defaultdict(list, engine_label=[(1, "car")])
    for name, case in CASES.items():
        key = JOB_IDS[name]
        rows["engine_data"].append((key, case.deleted))
        rows["engine_task"].append((key, 32, key))
        rows["engine_segment"].append((key, key, *case.segment))
        rows["engine_job"].append((key, key, None, None))
        rows["engine_labeledtrack"].append((key, key, 1))
        for frame in range(case.n_images):
            rows["engine_image"].append((1000 * key + frame, key, frame, f"p{frame}"))
        for index, keyframe in enumerate(parse_track_notation(case.keyframes)):
            rows["engine_trackedshape"].append((1000 * key + index, key, *keyframe))
    source = write_source(tmp_path_factory.mktemp("cases"), **rows)
    jobs = (plans.track_fill, plans.track_fill_intended, plans.job_integrity)
    return {job: group_by_job(job(spark, source)) for job in jobs}


@pytest.mark.parametrize("name", CASES)
def test_legacy_fill(results, name):
    rows, faults = (
        results[job][JOB_IDS[name]] for job in (plans.track_fill, plans.job_integrity)
    )
    actual = Counter((row.frame, row.outside, row.points) for row in rows)
    assert actual == Counter(parse_track_notation(CASES[name].legacy))
    assert all(row.path == f"p{row.frame}" for row in rows)
    assert [row.reason for row in faults] == list(filter(None, [CASES[name].fault]))


@pytest.mark.parametrize("name", CASES)
def test_corrected_fill(results, name):
    rows = results[plans.track_fill_intended][JOB_IDS[name]]
    assert sorted(
        (row.frame, False, row.points) for row in rows
    ) == parse_track_notation(CASES[name].corrected)


def test_forward_fill_uses_range_and_paths_of_segment_matching_job_id(spark, tmp_path):
    source = write_source(
        tmp_path,
        engine_label=[(1, "car")],
        engine_data=[(1, ""), (2, "")],
        engine_task=[(1, 32, 1), (2, 32, 2)],
        engine_segment=[(1, 2, 0, 3), (2, 1, 0, 9)],
        engine_job=[
            (1, 2, None, None),
            (2, 1, None, None),
            (3, 1, None, None),
            (4, 9, None, None),
        ],
        engine_image=[(frame, 1, frame, f"own{frame}") for frame in range(10)]
        + [(10 + frame, 2, frame, f"other{frame}") for frame in (0, 1, 2, 4)],
        engine_labeledtrack=[(1, 1, 1)],
        engine_trackedshape=[(1, 1, 1, False, "A")],
    )
    filled_df = plans.track_fill(spark, source).select("frame", "path")
    assert sorted(collect_row_counts(filled_df).elements()) == [
        (1, "own1"),
        (2, "other2"),
        (3, "other4"),
    ]
    assert set(collect_row_counts(plans.job_integrity(spark, source))) == {
        (3, "no_bounds"),
        (4, "no_data"),
    }


@pytest.mark.parametrize("segment", [(0, 2**31 - 1), (-(2**30), 0)])
def test_oversized_range_is_quarantined_without_being_filled(spark, tmp_path, segment):
    start = segment[0]
    source = write_source(
        tmp_path,
        **make_baseline_rows()
        | {
            "engine_segment": [(1, 1, *segment)],
            "engine_image": [(1, 1, start, "a.png")],
            "engine_labeledtrack": [(track_id, 1, 1) for track_id in range(1000)],
            "engine_trackedshape": [
                (track_id, track_id, start, False, "A") for track_id in range(1000)
            ],
        },
    )
    assert (1, "short_paths") in collect_row_counts(plans.job_integrity(spark, source))
    assert plans.track_fill(spark, source).isEmpty()


class ReferenceLegacyFill:
    """Pure Python reference for the legacy fill, using a backward scan for each track and frame."""

    def __init__(self, rows: Rows):
        self.rows = rows
        self.by_id = {
            table: {row[0]: row[1:] for row in table_rows}
            for table, table_rows in rows.items()
        }
        self.images = defaultdict(list)
        for _, data_id, frame, path in sorted(
            rows["engine_image"], key=lambda row: (row[2], row[0])
        ):
            if data_id is not None:
                self.images[data_id].append((frame, path))

    def upload_of(self, segment_id: int) -> int | None:
        task_id = self.by_id["engine_segment"].get(segment_id, [None])[0]
        return self.by_id["engine_task"].get(task_id, [None, None])[1]

    def track(self, track_id: int, job_id: int, data_id: int) -> list[tuple]:
        """Return the track's filled rows as (path, points, outside, frame) tuples.

        Raises KeyError if the image list has no entry at a forward-filled frame's position.
        """
        _, start, stop = self.by_id["engine_segment"][job_id]
        deleted_frames = self.by_id["engine_data"][data_id][0].split(",")
        active_frames = [
            frame
            for frame in range(start, stop - start + 1)
            if str(frame) not in deleted_frames
        ]
        images_by_position = dict(enumerate(self.images[self.upload_of(job_id)]))
        keyframes = [
            (path, points, outside, frame)
            for _, shape_track_id, frame, outside, points in self.rows[
                "engine_trackedshape"
            ]
            if shape_track_id == track_id
            for image_frame, path in self.images[data_id]
            if image_frame == frame
        ]
        anchor_frames = {
            frame for *_, outside, frame in keyframes if outside is not None
        } | {0}
        seed_frame = 0 if str(start) in deleted_frames else start - 1

        def fill_frame(frame: int) -> list[tuple]:
            latest_anchor = max(
                (f for f in active_frames if f <= frame and f in anchor_frames),
                default=None,
            )
            if latest_anchor is None:
                frame_rows = [row for row in keyframes if row[3] == seed_frame]
            else:
                frame_rows = [
                    row for row in keyframes if row[2:] == (False, latest_anchor)
                ]
            if latest_anchor != frame:
                frame_rows = [
                    (images_by_position[frame][1], *row[1:3], frame)
                    for row in frame_rows
                ]
            return frame_rows if frame == 0 else list(dict.fromkeys(frame_rows))

        inactive_keyframes = [row for row in keyframes if row[3] not in active_frames]
        return inactive_keyframes + [
            row for frame in active_frames for row in fill_frame(frame)
        ]

    def job(self, job_id: int, segment_id: int) -> list[tuple] | str:
        """Return the job's filled rows, or its quarantine reason if an integrity check fails."""
        data_id = self.upload_of(segment_id)
        referenced_segment_ids = {job[1] for job in self.rows["engine_job"]} & set(
            self.by_id["engine_segment"]
        )
        if data_id not in self.by_id["engine_data"]:
            return "no_data"
        if self.by_id["engine_data"][data_id] == (None,):
            return "null_deleted_frames"
        if job_id not in referenced_segment_ids:
            return "no_bounds"
        try:
            return [
                (job_id, path, *self.by_id["engine_label"][label_id], track_id, *rest)
                for track_id, track_job_id, label_id in self.rows["engine_labeledtrack"]
                if track_job_id == job_id and label_id in self.by_id["engine_label"]
                for path, *rest in self.track(track_id, job_id, data_id)
            ]
        except KeyError:
            return "short_paths"


@pytest.mark.parametrize("seed", [2, 3])
def test_legacy_fill_matches_reference_implementation(spark, tmp_path, seed):
    rows = make_messy_rows(seed)
    source = write_source(tmp_path, **rows)
    reference = ReferenceLegacyFill(rows)
    outcomes = {job[0]: reference.job(*job[:2]) for job in rows["engine_job"]}
    expected_faults = {
        job_id: outcome
        for job_id, outcome in outcomes.items()
        if isinstance(outcome, str)
    }
    expected_rows = [
        row
        for job_id, outcome in outcomes.items()
        if job_id not in expected_faults
        for row in outcome
    ]

    assert len(set(expected_faults.values())) == 4 and len(expected_rows) > 1000
    assert collect_row_counts(plans.job_integrity(spark, source)) == Counter(
        expected_faults.items()
    )
    assert collect_row_counts(plans.track_fill(spark, source)) == Counter(expected_rows)
