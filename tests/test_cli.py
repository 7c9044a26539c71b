"""Tests for the command-line interface."""

import csv

import pyarrow.parquet as pq
import pytest

from labelyard import cli
from tests.sources import make_baseline_rows, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)


def run(*args) -> int:
    return cli.main(list(map(str, args)))


def test_every_job_has_help_text(capsys):
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            run(name, "--help")
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_export_applies_cli_options(spark, tidy, root, tmp_path):
    options = [
        "--run-date",
        "2024-01-02",
        "--project-ids",
        32,
        7,
        "--output",
        tmp_path / "rows",
    ]
    assert run("export_validated", "--source", tidy, "--warehouse", root, *options) == 0
    assert (root / "validated_20240102.csv/_SUCCESS").exists()
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


def test_listing_prints_to_stdout(tidy, capsys):
    assert run("keyframe_listing", "--source", tidy, "--run-date", "2024-05-26") == 0
    stdout = capsys.readouterr().out
    assert "1/1.png" in stdout and "3/0.png" not in stdout


def test_long_listing_is_truncated_only_with_preview(tmp_path, capsys):
    polygons = [",".join(map(str, range(start, start + 60))) for start in range(50)]
    shapes = [(shape_id, 1, 1, 0, points) for shape_id, points in enumerate(polygons)]
    source = write_source(
        tmp_path, **make_baseline_rows() | {"engine_labeledshape": shapes}
    )
    options = ["--source", source, "--run-date", "2024-05-26"]

    run("keyframe_listing", *options)
    records = csv.DictReader(capsys.readouterr().out.splitlines())
    assert sorted(record["points"] for record in records) == sorted(
        [*polygons, "0,0,5,5"]
    )
    run("listing_print", *options)
    rows = [("1/0.png", "car", points) for points in polygons] + [
        ("1/1.png", "dog", "0,0,5,5")
    ]
    assert capsys.readouterr().out.splitlines() == list(map(repr, rows))
    run("keyframe_listing", *options, "--preview", 2)
    assert capsys.readouterr().out.count(".png") == 2


def test_validation_failure_prints_error_and_exits_nonzero(tidy, root, capsys):
    assert run("export_all", "--source", tidy, "--warehouse", root, "--strict") == 1
    assert "null_deleted_frames" in capsys.readouterr().err


def test_missing_column_fails_export_before_writing(root, tmp_path, capsys):
    source = write_source(tmp_path / "source", **make_baseline_rows())
    jobs_path = f"{source}/engine_job.parquet"
    pq.write_table(pq.read_table(jobs_path).drop_columns("stage"), jobs_path)
    options = ["--source", source, "--warehouse", root, "--run-date", "2024-05-28"]
    assert run("export_validated", *options) == 1
    assert (
        "engine_job.stage is missing" in capsys.readouterr().err and not root.exists()
    )


def test_run_date_is_required(tidy, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("keyframe_listing", "--source", tidy)
    assert "--run-date" in capsys.readouterr().err
