"""Tests for warehouse exports on initial runs, reruns and restarts after a failure."""

import csv
import io
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labelyard import plans
from labelyard.errors import InvalidAnnotationJobs, SchemaMismatch
from labelyard.storage import files
from labelyard.storage.csv_export import ALL_LABELS_EXPORT, CsvExport
from labelyard.storage.warehouse import Warehouse
from tests.comparison import run_reference_sql, collect_row_counts
from tests.interruptions import stopped_at
from tests.sources import EDGE_CASE_TEXT, make_baseline_rows, write_source

MAY_27 = date(2024, 5, 27)
MAY_28 = date(2024, 5, 28)
HEADER = ["", "file_name", "class", "points"]
ACCEPTED = [
    ("1/0.png", "car", "1,0,9,9"),
    ("1/1.png", "dog", "0,0,5,5"),
    ("1/2.png", "dog", "0,0,5,5"),
]
UNACCEPTED = [("2/0.png", "car", "2,0,9,9")]


@pytest.fixture
def trackless(tmp_path) -> str:
    """Write the baseline source with its only track removed."""
    return write_source(
        tmp_path / "trackless", **make_baseline_rows() | {"engine_labeledtrack": []}
    )


def read_exported_rows(export_dir: Path, header: bool) -> list[tuple]:
    """Read an export with the standard library CSV reader, checking its header and row index."""
    records = []
    for part in sorted(export_dir.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.reader(csv_file)
            if header:
                assert next(reader) == HEADER
            records += reader
    assert sorted(int(record[0]) for record in records) == list(range(len(records)))
    return sorted(tuple(record[1:]) for record in records)


def read_table_rows(store: Warehouse, table: str, *columns: str) -> list[tuple]:
    df = store.spark.table(store.table_name(table)).select(*columns)
    return sorted(collect_row_counts(df).elements())


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_rerun_overwrites_only_its_run_date(spark, tidy, trackless, store, root):
    spark.range(1).createOrReplaceTempView("labels")
    plans.export_validated(spark, tidy, store, MAY_27)
    plans.export_validated(spark, tidy, store, MAY_28)
    assert len(read_table_rows(store, "labels", "file_name")) == 2 * len(ACCEPTED)
    plans.export_validated(spark, trackless, store, MAY_28)

    assert read_exported_rows(root / "validated_20240527.csv", header=True) == ACCEPTED
    assert (
        read_exported_rows(root / "validated_20240528.csv", header=True) == ACCEPTED[:1]
    )
    assert read_table_rows(store, "labels", "run_date") == [(MAY_27,)] * 3 + [(MAY_28,)]
    quarantine_df = spark.read.parquet(store.path("quarantine/validated_20240528"))
    assert list(collect_row_counts(quarantine_df).elements()) == [
        (3, "null_deleted_frames")
    ]
    assert spark.table("labels").columns == ["id"]
    spark.catalog.dropTempView("labels")


def test_export_all_overwrites_partial_output(spark, tidy, store, root):
    # Simulate partial output left by an interrupted write.
    (root / "all_labels.csv/_temporary").mkdir(parents=True)
    (root / "all_labels.csv/part-00099.csv").write_text("0,stale.png,car,1\n")
    plans.export_all(spark, tidy, store)

    assert (
        read_exported_rows(root / "all_labels.csv", header=False)
        == ACCEPTED + UNACCEPTED
    )
    assert (
        read_table_rows(store, "unvalid", "file_name", "class", "points")
        == ACCEPTED + UNACCEPTED
    )


def test_exported_files_match_returned_rows_for_edge_case_text(
    spark, messy, store, root
):
    returned_rows = collect_row_counts(plans.export_all(spark, messy, store)).elements()
    expected = sorted(tuple(value or "" for value in row) for row in returned_rows)
    assert read_exported_rows(root / "all_labels.csv", header=False) == expected


def test_unmatched_project_filter_writes_empty_export(spark, tidy, store, root):
    assert plans.export_validated(
        spark, tidy, store, project_ids=[7], strict=True
    ).isEmpty()
    assert read_exported_rows(root / "validated_20240528.csv", header=True) == []


@pytest.mark.parametrize(
    "export",
    [
        plans.export_validated,
        plans.export_all,
        plans.daily_export_run,
        plans.export_prior_day,
    ],
)
def test_strict_mode_fails_before_writing(spark, tidy, store, root, export):
    with pytest.raises(InvalidAnnotationJobs, match=r"3 \(null_deleted_frames\)"):
        export(spark, tidy, store, strict=True)
    assert not root.exists()


def test_corrected_export_does_not_quarantine_jobs(spark, tidy, store, root):
    plans.export_validated_intended(spark, tidy, store)
    labels = [*ACCEPTED, ("3/0.png", "car", "3,0,9,9")]
    assert read_exported_rows(root / "corrected_20240528.csv", header=True) == labels
    assert (
        read_table_rows(store, "corrected_labels", "file_name", "class", "points")
        == labels
    )


def test_rendered_lines_match_sorted_csv_writer_output(spark, messy, store, root):
    plans.export_csv_lines(spark, messy, store)
    labels = [
        row[:3]
        for row in collect_row_counts(
            run_reference_sql("export_validated", messy)
        ).elements()
    ]
    labels.sort(key=lambda label: [(value is not None, value or "") for value in label])
    expected = io.StringIO()
    writer = csv.writer(expected, lineterminator="\n")
    writer.writerows([HEADER, *[(index, *label) for index, label in enumerate(labels)]])

    parts = sorted((root / "rendered/validated_20240528.csv").glob("part-*"))
    assert b"".join(part.read_bytes() for part in parts) == expected.getvalue().encode()


def test_restarted_daily_run_resumes_from_original_snapshot(
    spark, tidy, trackless, store, root
):
    with stopped_at(CsvExport, "publish", lambda export, *_: export.table == "unvalid"):
        plans.daily_export_run(spark, tidy, store)
    assert not list(root.rglob("manifest"))
    mtimes = get_part_file_mtimes(root / "validated_20240528.csv")

    manifest = plans.daily_export_run(spark, trackless, store)
    assert set(collect_row_counts(manifest)) == {
        ("validated", 2, 1, 1, 2),
        ("all", 3, 1, 2, 2),
    }
    assert get_part_file_mtimes(root / "validated_20240528.csv") == mtimes
    assert (
        read_exported_rows(root / "all_labels.csv", header=False)
        == ACCEPTED + UNACCEPTED
    )

    plans.daily_export_run(spark, trackless, store)
    assert (
        read_exported_rows(root / "validated_20240528.csv", header=True) == ACCEPTED[:1]
    )


def test_manifest_counts_match_exported_rows(spark, sample, store, root):
    manifest = plans.daily_export_run(spark, sample, store).collect()
    assert {
        row.export_name: row.n_shape_rows + row.n_track_rows for row in manifest
    } == {
        "validated": len(
            read_exported_rows(root / "validated_20240528.csv", header=True)
        ),
        "all": len(read_exported_rows(root / "all_labels.csv", header=False)),
    }


def test_incremental_export_overwrites_only_its_partition(
    spark, tidy, trackless, store, root
):
    plans.export_prior_day(spark, tidy, store, MAY_27)
    plans.export_prior_day(spark, tidy, store, MAY_28)
    mtimes = get_part_file_mtimes(root / f"increments/run_date={MAY_28}")
    plans.export_prior_day(spark, trackless, store, MAY_27)

    assert collect_row_counts(spark.table(store.table_name("increments"))) == Counter(
        [(*ACCEPTED[0], MAY_27)]
    )
    assert get_part_file_mtimes(root / f"increments/run_date={MAY_28}") == mtimes


def test_backfill_skips_completed_dates_and_retries_incomplete_date(
    spark, sample, store, root
):
    with stopped_at(
        Warehouse, "replace", lambda _, name, *__: name.endswith("ledger/20240528")
    ):
        plans.export_catch_up(spark, sample, store, dates_per_run=2)
    mtimes = get_part_file_mtimes(root / f"increments/run_date={MAY_27}")

    ledger = plans.export_catch_up(spark, sample, store)
    assert collect_row_counts(ledger) == collect_row_counts(
        run_reference_sql("export_catch_up", sample)
    )
    assert (
        mtimes
        and get_part_file_mtimes(root / f"increments/run_date={MAY_27}") == mtimes
    )
    counts_df = spark.read.parquet(store.path("increments")).groupBy("run_date").count()
    assert collect_row_counts(counts_df) == collect_row_counts(
        ledger.select("run_date", "n_rows")
    )


def test_backfill_rejects_empty_date_range(spark, tidy, store):
    with pytest.raises(ValueError, match="at least one date"):
        plans.export_catch_up(spark, tidy, store, MAY_28, MAY_27)


@pytest.mark.parametrize(("job_id", "labels"), [(1, ACCEPTED), (3, []), (404, [])])
def test_single_job_labels(spark, tidy, job_id, labels):
    result_df = plans.single_job_labels(spark, tidy, job_id).select(
        "file_name", "class", "points"
    )
    assert sorted(collect_row_counts(result_df).elements()) == labels


def test_label_table_rebuild_drops_stale_project_partitions(
    spark, tidy, store, root, tmp_path
):
    plans.label_table_build(spark, tidy, store)
    source = write_source(
        tmp_path / "moved", **make_baseline_rows() | {"engine_task": [(2, 34, 2)]}
    )
    plans.label_table_build(spark, source, store)

    assert [path.name for path in root.glob("label_table/project_id=*")] == [
        "project_id=34"
    ]
    assert read_table_rows(store, "label_table", "project_id", "file_name") == [
        (34, "2/0.png")
    ]


def test_warehouse_load_is_idempotent_and_line_counts_reconcile(spark, messy, store):
    plans.warehouse_load(spark, messy, store)
    loaded_df = plans.warehouse_load(spark, messy, store)
    assert collect_row_counts(loaded_df) == collect_row_counts(
        run_reference_sql("warehouse_load", messy)
    )

    lines_df = spark.read.parquet(f"{messy}/warehouse_lines.parquet")
    n_headers = lines_df.filter(lines_df.line == ",".join(HEADER)).count()
    n_malformed = spark.read.parquet(store.path("quarantine/archived_lines")).count()
    assert (
        n_headers
        + n_malformed
        + len(read_table_rows(store, "archived_labels", "line_id"))
        == lines_df.count()
    )


def test_exports_load_directly_from_warehouse_directory(spark, tidy, store, root):
    plans.export_validated(spark, tidy, store, MAY_28)
    # Simulate a legacy single-file export with one truncated line.
    (root / "all_labels.csv").write_text(
        '0,old.png,car,"1,2,3,4"\n1,cut.png,car,"1,2\n'
    )
    loaded_df = plans.warehouse_load(spark, root, store)
    assert collect_row_counts(
        loaded_df.select("file_name", "class", "points", "export_date")
    ) == Counter(
        [("old.png", "car", "1,2,3,4", None), *[(*label, MAY_28) for label in ACCEPTED]]
    )


def test_overwritten_file_is_fully_reloaded_with_new_ids(spark, store, tmp_path):
    # Synthetic exports. The dated file has a multiline record between two truncated lines.
    (tmp_path / "validated_20240101.csv").write_text(
        '0,a,car,"1\n1,"two\n""odd""\nlines",car,"1,2"\n2,b,car,"1\n3,c,car,1\n'
    )
    for names in (["old0", "old1"], ["new0", "new1", "new2"], ["new0", "new1", "new2"]):
        lines = [f"{index},{name},car,1\n" for index, name in enumerate(names)]
        (tmp_path / "all_labels.csv").write_text("".join(lines))
        loaded_rows = plans.warehouse_load(spark, tmp_path, store).collect()
    names = ["c", "new0", "new1", "new2", "old0", "old1", 'two\n"odd"\nlines']
    assert sorted(row.file_name for row in loaded_rows) == names
    assert len({row.line_id for row in loaded_rows}) == len(loaded_rows)
    assert spark.read.parquet(store.path("quarantine/archived_lines")).count() == 2


def test_missing_column_preserves_previous_export(spark, tidy, trackless, store, root):
    plans.export_validated(spark, tidy, store)
    jobs_path = f"{trackless}/engine_job.parquet"
    pq.write_table(pq.read_table(jobs_path).drop_columns("stage"), jobs_path)
    with pytest.raises(SchemaMismatch, match="engine_job.stage is missing"):
        plans.export_validated(spark, trackless, store)
    assert read_exported_rows(root / "validated_20240528.csv", header=True) == ACCEPTED


def test_strict_restart_fails_on_stored_validation_errors(spark, tidy, store, root):
    with stopped_at(CsvExport, "publish"):
        plans.daily_export_run(spark, tidy, store)
    with pytest.raises(InvalidAnnotationJobs):
        plans.daily_export_run(spark, tidy, store, strict=True)
    assert not list(root.glob("*.csv"))


def test_failed_write_or_swap_preserves_previous_export(spark, store, root):
    def publish(name_expr: str) -> None:
        columns = (
            "id AS row_index",
            f"{name_expr} AS file_name",
            "'car' AS class",
            "'1' AS points",
        )
        ALL_LABELS_EXPORT.publish(store, spark.range(1).selectExpr(*columns))

    publish("'old'")
    with stopped_at(
        files, "rename", lambda _, path, __: path.endswith("_previous/all_labels.csv")
    ):
        publish("'half-switched'")
    with pytest.raises(Exception, match="disk is full"):
        publish("string(raise_error('disk is full'))")
    assert read_table_rows(store, "unvalid", "file_name") == [("old",)]

    publish("'new'")
    assert read_table_rows(store, "unvalid", "file_name") == [("new",)]
    assert read_exported_rows(root / "_previous/all_labels.csv", header=False) == [
        ("old", "car", "1")
    ]


def test_listing_lines_match_python_repr_in_job_order(spark, tmp_path):
    names = [
        *EDGE_CASE_TEXT,
        "it's",
        '"it\'s"',
        "\x00\x7f\xa0\xad",
        "\u2028\ue000",
        "\U000e0001%",
    ]
    rows = make_baseline_rows() | {
        "engine_label": list(enumerate(names)),
        "engine_labeledshape": [
            (n, 3 - 2 * (n % 2), n, 0, None) for n in range(len(names))
        ],
    }
    lines = (
        plans.listing_print(spark, write_source(tmp_path, **rows))
        .orderBy("line_no")
        .collect()
    )
    expected = [(1, "shape", repr(("1/0.png", name, None))) for name in names[1::2]]
    expected += [(1, "track", repr(("1/1.png", names[2], "0,0,5,5")))]
    expected += [(3, "shape", repr(("3/0.png", name, None))) for name in names[0::2]]
    assert lines == [(line_no, *line) for line_no, line in enumerate(expected, start=1)]
