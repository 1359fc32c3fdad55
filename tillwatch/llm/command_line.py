"""Command-line interface for running a corpus job on a data directory and saving its result."""

from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import build_session
from tillwatch.sources.scratch import temporary_scratch


def run_from_command_line(
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]], argv: Sequence[str]
) -> None:
    """Run the selected job, write Parquet output to a new directory, and clean up scratch data."""
    parser = ArgumentParser(description="Run a job over the corpus tables.")
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="the folder with each table as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.local_cores)
    with temporary_scratch(spark):
        jobs[args.job](spark, args.data).write.parquet(args.output)
