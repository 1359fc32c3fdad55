"""CLI entry point that parses arguments and runs the selected command."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import tillwatch
from tillwatch.cli import general, governance, logs, monitoring, retail
from tillwatch.plans.run_state import RetriesExhaustedError, RunActiveError
from tillwatch.quality.suite import QualityError
from tillwatch.session import build_session
from tillwatch.sources.scratch import temporary_scratch

# Exit codes that let a scheduler distinguish expected failures from a crash (exit code 1).
REFUSED, TESTS_FAILED, CANNOT_RUN = 2, 3, 4

_EXIT_CODES = {
    ValueError: REFUSED,
    FileNotFoundError: REFUSED,
    AnalysisException: REFUSED,
    QualityError: TESTS_FAILED,
    RunActiveError: CANNOT_RUN,
    RetriesExhaustedError: CANNOT_RUN,
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(prog="tillwatch", description=tillwatch.__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (retail, logs, monitoring, governance, general):
        for command in module.COMMANDS:
            help_text = command.job.__doc__
            subparser = subparsers.add_parser(
                command.name, help=help_text, description=help_text
            )
            subparser.set_defaults(job=command.job)
            for add_option in command.options:
                add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, clean up its scratch data and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session(args.local_cores)
    try:
        with temporary_scratch(spark):
            args.job(spark, args)
    except tuple(_EXIT_CODES) as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return next(
            code
            for exc_type, code in _EXIT_CODES.items()
            if isinstance(error, exc_type)
        )
    return 0
