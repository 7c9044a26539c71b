"""Builders for small synthetic source datasets used in tests."""

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from labelyard.functions.csv_text import HEADER
from labelyard.sources.schemas import SCHEMAS

Rows = dict[str, list[tuple]]

# Edge-case strings for names and paths.
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "#comment",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "﻿mark",
    "Straße",
    "～ wide",
    "\U0001f697 car",
]

# Deliberately malformed or unusual shape coordinates.
EDGE_CASE_POINTS = [
    None,
    "",
    " ",
    ",",
    "1,2",
    "1,2,3",
    "1,2,3,4,5",
    "1,2,3,4,",
    "1,2,3,4\n",
    "1,2,\t3,4",
    "nan,2,3,4",
    "1.,2,3,4",
    "+1,2,3,4",
    "1e5,2,3,4",
    "1234567890,2,3,4",
    "١,2,3,4",
    " 1 , 2 ,30, 40 ",
    "2.5e-05,0,3,4",
    "0,0,1e-99,1e-99",
    "-0,-8,-3,0",
    "5,5,5,9",
    "7,7,7,7",
    "0,0,999999999,999999999",
]

# Deliberately malformed or unusual export lines; `{}` is a placeholder for the row index.
EDGE_CASE_LINES = [
    None,
    "",
    HEADER,
    HEADER + " ",
    "{},,,",
    '{},"","",""',
    "{},NULL,NULL,NULL",
    '{}, a ,b\\,"""1"",2"',
    '{},"""","a\nb",c\n',
    '{},a,car,"1,2',
    "{},a,car,1,2,3,4",
    '{},a"b,car,1',
    '{},"a"b,car,1',
    '{},a,car,"1"\n',
    "{},a,car",
    "-{},a,car,1",
    "00{},a,car,1",
    "999999999999999999,a,car,1",
    "1000000000000000000,a,car,1",
    "a,car,1",
]


def as_arrow(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert `rows` to an Arrow table using the declared schema of `table`."""
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given rows as Parquet source tables, leaving all other tables empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            as_arrow(table, tables.get(table, [])), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def may_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC datetime in May 2024. Days above 31 roll over into June."""
    return datetime(2024, 5, 1, hour, minute, tzinfo=UTC) + timedelta(days=day - 1)


def make_baseline_rows() -> Rows:
    """Return rows for project 32: accepted job 1, open job 2, and accepted but invalid job 3."""
    return {
        "engine_project": [(32, "yard")],
        "engine_task": [(1, 32, 1), (2, 32, 2), (3, 32, 3)],
        "engine_data": [(1, ""), (2, ""), (3, None)],
        "engine_segment": [(1, 1, 0, 2), (2, 2, 0, 2), (3, 3, 0, 2)],
        "engine_job": [
            (1, 1, "acceptance", may_datetime(26, 9)),
            (2, 2, "annotation", may_datetime(26, 9)),
            (3, 3, "acceptance", may_datetime(27, 9)),
        ],
        "engine_image": [
            (10 * data_id + frame, data_id, frame, f"{data_id}/{frame}.png")
            for data_id in (1, 2, 3)
            for frame in range(3)
        ],
        "engine_label": [(1, "car"), (2, "dog")],
        "engine_labeledshape": [(job, job, 1, 0, f"{job},0,9,9") for job in (1, 2, 3)],
        "engine_labeledtrack": [(1, 1, 2)],
        "engine_trackedshape": [(1, 1, 1, False, "0,0,5,5")],
    }


class _MessySourceBuilder:
    """Builds random source data with a high rate of every edge case the schemas allow."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows: Rows = {table: [] for table in SCHEMAS}
        self.ids = iter(self.random.sample(range(-(2**40), 2**62), 100_000))
        self.segment_ids = count(2**33)

    def rarely(self, edge_cases: Sequence, default, probability: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def add(self, table: str, *values) -> int:
        self.rows[table].append((row_id := next(self.ids), *values))
        return row_id

    def points(self) -> str | None:
        x, y = self.random.choice([(0, 0), (2, 1), (-9, 30), (60, 60)])
        width = self.random.choice([4, 8, 8.25, 12, 16])
        height = self.random.choice([8, 8.5, 16])
        box = f"{x},{y},{x + width},{y + height}"
        return self.rarely(
            EDGE_CASE_POINTS, self.rarely([f"{box},{x},{y + 1}"], box), 0.15
        )

    def stage(self) -> str | None:
        valid_stage = self.random.choice(
            ["annotation", "validation", "acceptance", "acceptance"]
        )
        return self.rarely(
            [None, "Acceptance", "acceptance ", "deleted", ""], valid_stage, 0.15
        )

    def instant(self) -> datetime:
        midnight = may_datetime(self.random.choice([19, 26, 27, 27, 28, 29, 33, 34]))
        offset = timedelta(minutes=30 * self.random.choice([-1, 0, 0, 1, 2, 3, 20]))
        return midnight + offset + timedelta(microseconds=self.rarely([-1, 1], 0, 0.3))

    def upload(self, frames: range) -> int:
        deleted = [str(frame) for frame in frames if self.random.random() < 0.2]
        deleted += self.random.sample(
            ["", "None", "07", "+3", " 2", "4 ", "0", "-0", "1e1"], 2
        )
        deleted += self.random.sample(
            ["999999999", "1000000000", "4294967298", "5\t", "6\n"], 1
        )
        self.random.shuffle(deleted)
        data_id = self.add(
            "engine_data", self.rarely([None, "", "", ""], ",".join(deleted), 0.25)
        )
        image_frames = range(min(frames.start, 0), frames.stop - self.rarely([6], 0))
        for frame in image_frames if len(image_frames) < 100 else frames:
            for _ in range(self.rarely([0, 2, 2], 1, 0.1)):
                shared_path = self.rarely(
                    [f"{self.random.randrange(40)}.png"], None, 0.04
                )
                path = self.rarely(
                    EDGE_CASE_TEXT, shared_path or f"{data_id}/{frame}.png", 0.02
                )
                self.add(
                    "engine_image", self.rarely([None], data_id, 0.02), frame, path
                )
        return data_id

    def job(
        self, job_id: int, segment_id: int, frames: range, labels: list[int]
    ) -> None:
        updated_at = self.rarely([None], self.instant())
        if self.random.random() < 0.95:
            self.rows["engine_job"].append(
                (job_id, segment_id, self.stage(), updated_at)
            )
        for _ in range(self.random.randrange(20)):
            shape = (
                job_id,
                self.random.choice(labels),
                self.random.choice(frames),
                self.points(),
            )
            for _ in range(self.rarely([2, 3], 1)):
                self.add("engine_labeledshape", *shape)
        for _ in range(self.random.randrange(7)):
            track_id = self.add(
                "engine_labeledtrack", job_id, self.random.choice(labels)
            )
            for _ in range(self.random.randrange(9)):
                outside = self.random.choice([False, False, False, False, True, None])
                keyframe = (self.random.choice(frames), outside, self.points())
                for _ in range(self.rarely([2], 1)):
                    self.add(
                        "engine_trackedshape",
                        self.rarely([5], track_id, 0.02),
                        *keyframe,
                    )
        for _ in range(self.random.randrange(9)):
            op = self.rarely(["delete", "insert", "DELETE"], "update", 0.3)
            event_time = self.instant()
            logged_at = event_time + timedelta(
                hours=self.random.choice([0, 0, 1, 2, 24, 150])
            )
            self.add(
                "job_changes",
                op,
                job_id,
                segment_id,
                self.stage(),
                event_time,
                logged_at,
            )
            self.rows["job_changes"] += self.rarely([self.rows["job_changes"][-1:]], [])

    def task(self, labels: list[int]) -> None:
        # Include start frames near bitmap word and frame slice boundaries, and the int32 maximum.
        base = self.random.choice([0, 0, 0, 0, 0, 0, -3, 58, 16_378, 2**31 - 18, -70])
        frames = range(base - 1, base + 18)
        data_id = self.rarely([None, 7], self.upload(frames), 0.05)
        used_data_ids = [row[2] for row in self.rows["engine_task"]]
        project_id = self.random.choice([32, 32, 32, 34, 34, 1, 99, None])
        task_id = self.add(
            "engine_task", project_id, self.rarely(used_data_ids or [None], data_id)
        )
        for segment_index in range(self.random.randint(1, 4)):
            segment_id = next(self.segment_ids)
            start = base + (self.random.randrange(6) if segment_index else 0)
            stop = self.rarely([start - 1, start], base + self.random.randint(6, 17))
            if self.random.random() < 0.95:
                segment = (segment_id, self.rarely([3], task_id, 0.04), start, stop)
                self.rows["engine_segment"].append(segment)
            self.job(
                segment_id,
                self.rarely([segment_id - 1], segment_id, 0.15),
                frames,
                labels,
            )

    def export_file(self, file_name: str) -> None:
        self.add("warehouse_lines", file_name, HEADER)
        for index in range(70):
            valid_line = f'{{}},{self.random.randrange(60)}.png,car,"1,2,3,4"'
            for _ in range(self.rarely([0, 2], 1)):
                line = self.rarely(EDGE_CASE_LINES, valid_line, 0.3)
                self.add("warehouse_lines", file_name, line and line.format(index))


def make_messy_rows(seed: int) -> Rows:
    """Return a small random dataset with many nulls, ties, duplicates and dangling foreign keys."""
    builder = _MessySourceBuilder(seed)
    builder.rows["engine_project"] = [(1, "yard"), (2, None), (32, "yard"), (34, "")]
    variants = [
        "car",
        "Car",
        " car",
        "CAR ",
        "café",
        "café",
        "road  sign",
        "road sign",
    ]
    labels = [
        builder.add("engine_label", name)
        for name in [*variants, *variants, *EDGE_CASE_TEXT]
    ]
    for _ in range(60):
        builder.task(
            [builder.rarely([11], label) for label in builder.random.sample(labels, 2)]
        )
    for date_suffix in (
        "20240227",
        "20240228",
        "20240229",
        "20240302",
        "20240230",
        "2024022",
    ):
        builder.export_file(f"validated_{date_suffix}.csv")
    for name in (
        "all_labels.csv",
        "validated_20240301.csv\n",
        "validated_20240301_csv",
    ):
        builder.export_file(name)
    builder.add("warehouse_lines", "validated_20240301.csv", "cut")
    for rows in builder.rows.values():
        builder.random.shuffle(rows)
    return builder.rows
