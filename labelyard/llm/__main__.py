"""Command-line interface: `python -m labelyard.llm JOB --corpus FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from labelyard.llm.jobs import JOBS
from labelyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv` and write its report as Parquet."""
    parser = argparse.ArgumentParser(
        prog="labelyard.llm", description="Report on a text corpus."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=doc)
        command.add_argument("--corpus", required=True, help="folder of Parquet tables")
        command.add_argument(
            "--output", required=True, help="new folder for the report"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"labelyard {args.job}")
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
