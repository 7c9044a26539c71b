"""Command-line interface: `python -m labelyard JOB --source FOLDER [options]`."""

import argparse
import csv
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labelyard import plans, streaming
from labelyard.errors import LabelyardError
from labelyard.session import build_session
from labelyard.sources import Database, Source
from labelyard.storage.warehouse import Warehouse
from labelyard.streaming.runner import TriggerConfig

_log = logging.getLogger("labelyard")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Dates have no CLI default, so a scheduler must pass the run date explicitly.
_DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}

# A job exposes an option only if its function has a parameter of the same name.
_OPTIONS = {
    "run_date": {**_DATE_OPTION, "help": "UTC day that the run stands for"},
    "first_run_date": {**_DATE_OPTION, "help": "first day to catch up"},
    "last_run_date": {**_DATE_OPTION, "help": "last day to catch up"},
    "dates_per_run": {"type": int, "help": "days that share one reading of the source"},
    "project_ids": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "projects to take",
    },
    "strict": {
        "action": "store_true",
        "help": "stop at a faulty job instead of setting it aside",
    },
    "job_id": {
        "type": int,
        "help": "job to take, by default the one with the most shapes",
    },
    "feed_cuts": {
        "type": _parse_timestamp,
        "nargs": "*",
        "metavar": "TIME",
        "help": "where batches end",
    },
    "refresh_to": {
        "type": lambda text: None if text == "latest" else _parse_timestamp(text),
        "nargs": "+",
        "required": True,
        "metavar": "TIME",
        "help": "instants to refresh to in turn, or `latest`",
    },
    "max_attempts": {"type": int, "help": "copies to make before giving up"},
    "top": {"type": int, "help": "images to list per project"},
    "n_clusters": {"type": int, "help": "box sizes to learn"},
}


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a JDBC URL"
    )
    parser.add_argument(
        "--connection",
        type=Path,
        metavar="FILE",
        help="JSON with further fields of a Database",
    )
    if "warehouse" in parameters:
        parser.add_argument(
            "--warehouse", required=True, help="folder that receives the outputs"
        )
        parser.add_argument(
            "--database", help="catalog database for the warehouse's tables"
        )
        parser.add_argument(
            "--hive", action="store_true", help="register tables in the metastore"
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="most source files in one batch"
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every so often"
        )
    for name, option in _OPTIONS.items():
        if name in parameters:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(flag, default=parameters[name].default, **option)
    if "out" in parameters:
        parser.set_defaults(out=sys.stdout, output=None, preview=None)
        return
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--output", help="write the returned rows to this new Parquet folder"
    )
    group.add_argument(
        "--preview", type=int, metavar="N", help="show N returned rows as a table"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labelyard", description="Run one of the label jobs."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        doc = inspect.getdoc(job)
        _add_job_arguments(
            commands.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _build_source(given: argparse.Namespace) -> Source:
    if not given.source.startswith("jdbc:"):
        return given.source
    connection_options = (
        json.loads(given.connection.read_text()) if given.connection else {}
    )
    return Database(given.source, **connection_options)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    options = {
        name: getattr(given, name) for name in (*_OPTIONS, "out") if name in given
    }
    if "warehouse" in given:
        options["warehouse"] = Warehouse(spark, given.warehouse, given.database)
    if "interval" in given:
        options["pace"] = TriggerConfig(given.files_per_batch, given.interval)
    return JOBS[given.job](spark, _build_source(given), **options)


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV without truncation, fetching them partition by partition."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator(prefetchPartitions=True))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit status.

    Jobs that don't write to a warehouse print all result rows unless an output option is set.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s labelyard: %(message)s")
    _log.setLevel(logging.INFO)
    _log.info("Starting %s", args.job)
    spark = build_session(f"labelyard {args.job}", hive=getattr(args, "hive", False))
    try:
        result = _run_job(spark, args)
    except LabelyardError as error:
        print(f"labelyard {args.job}: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif args.preview is not None:
        result.show(args.preview, truncate=False)
    elif "warehouse" not in args and "out" not in args:
        _print_csv(result)
    _log.info("Finished %s", args.job)
    return 0
