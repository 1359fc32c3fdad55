"""Command declaration utilities, plus options and helpers shared across commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.inputs import FORMATS, SCHEMAS, read_with_schema
from tillwatch.sources.retention import reclaim
from tillwatch.sources.tables import StoredTable

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A job and its options. The job's name and docstring are the command's name and help."""

    job: Job
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.job.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Job], Command]:
    """Return a decorator that turns a function of ``(spark, args)`` into a command."""
    return lambda job: Command(job, options)


def option(name: str, description: str, **settings) -> Option:
    """Define a CLI argument, forwarding ``settings`` to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=description, **settings)


def path(name: str, description: str, required: bool = True) -> Option:
    """Define an option for a file or directory path on any file system Spark can access."""
    return option(name, description, required=required, metavar="PATH")


def datetime_option(name: str, description: str) -> Option:
    """Define an option for an ISO 8601 timestamp, assumed to be UTC if it has no offset."""
    return option(name, description, type=_parse_time, metavar="TIME")


OUTPUT = path("--output", "the folder below which the job keeps its tables")
FORMAT = option(
    "--format", "the format of the input files", choices=FORMATS, default="parquet"
)
SAVE_TO = path(
    "--save-to", "store the whole result here instead of printing some", required=False
)
ROWS = option("--rows", "how many rows to print", type=int, default=20)
DELAY = option(
    "--delay-hours", "how long readers may use withdrawn files", type=float, default=2
)


def read_rows(
    spark: SparkSession, location: str, table_name: str, file_format: str
) -> DataFrame:
    """Read an input from another job's stored table, falling back to plain files."""
    stored_table = StoredTable(spark, location)
    if stored_table.exists():
        return stored_table.read().to(StructType.fromDDL(SCHEMAS[table_name]))
    return read_with_schema(spark, location, table_name, file_format)


def deliver(result_df: DataFrame, args: Namespace) -> None:
    """Save or print a result according to the ``SAVE_TO`` and ``ROWS`` options."""
    if args.save_to:
        StoredTable(result_df.sparkSession, args.save_to).replace(result_df)
    else:
        result_df.show(args.rows, truncate=False)


def print_tombstoned_folders(
    table: StoredTable, now: datetime, args: Namespace
) -> None:
    """Print each tombstoned folder, its size, and whether the ``DELAY`` grace period has passed."""
    for folder in reclaim(table, now, timedelta(hours=args.delay_hours)):
        print(folder)


def _parse_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
