"""Command-line interface with one command per job. Prints the job report and exits 1 on failure."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.cli import analysis, backfills, streams, ticks
from tickloom.session import build_session

COMMANDS = (*ticks.COMMANDS, *backfills.COMMANDS, *analysis.COMMANDS, *streams.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.run.__doc__
        command.configure(
            subparsers.add_parser(command.name, help=summary, description=summary)
        )
    args = parser.parse_args(argv)
    report = args.run(SparkSession.getActiveSession() or build_session(), args)
    print(report)
    return 1 if report.failure else 0
