"""General-purpose commands for streaming jobs, named queries and stored tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli.arguments import (
    FORMAT,
    OUTPUT,
    ROWS,
    SAVE_TO,
    command,
    deliver,
    option,
    path,
)
from tillwatch.cli.monitoring import (
    MAPPINGS,
    SETTINGS,
    resolve_mappings,
    resolve_settings,
)
from tillwatch.sources.tables import StoredTable
from tillwatch.streaming.alerts import AlertRouter, AlertStates, SloMonitoring
from tillwatch.streaming.jobs import MAX_BATCH_BYTES, StreamJob
from tillwatch.streaming.lineage import CurrentLineage
from tillwatch.streaming.logs import LogCollection, LogIntake, LogRates
from tillwatch.streaming.metrics import SeriesUpdates
from tillwatch.streaming.sales import FeedStaging, HourlySales

_STREAMS: dict[str, Callable[[SparkSession, Namespace], StreamJob]] = {
    "staging": lambda spark, args: FeedStaging(spark, args.output),
    "hourly-sales": lambda spark, args: HourlySales(spark, args.output),
    "logs": lambda spark, args: LogCollection(spark, args.output),
    "log-rates": lambda spark, args: LogRates(spark, args.output),
    "log-intake": lambda spark, args: LogIntake(spark, args.output),
    "series": lambda spark, args: SeriesUpdates(
        spark, args.output, resolve_mappings(spark, args)
    ),
    "rules": lambda spark, args: AlertStates(
        spark, args.output, resolve_settings(args).rules
    ),
    "router": lambda spark, args: AlertRouter(
        spark, args.output, resolve_settings(args).routing
    ),
    "monitoring": lambda spark, args: SloMonitoring(
        spark, args.output, resolve_settings(args)
    ),
    "lineage": lambda spark, args: CurrentLineage(spark, args.output),
}

_AREAS = "retail quality plans logs metrics alerts workflows catalog lineage streaming".split()
_STREAM = option("name", "which job", choices=_STREAMS)
_TABLE = option("table", "the folder of a stored table")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"tillwatch.{subpackage}.queries") for subpackage in _AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@command(
    _STREAM,
    path("--inbox", "the folder in which files arrive"),
    OUTPUT,
    option(
        "--every", "seconds between batches; by default, stop on catching up", type=int
    ),
    option(
        "--max-batch-bytes",
        "the most to take in at once",
        type=int,
        default=MAX_BATCH_BYTES,
    ),
    SETTINGS,
    MAPPINGS,
    FORMAT,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job = _STREAMS[args.name](spark, args)
    job.start(
        args.inbox, args.every, args.max_batch_bytes, args.format
    ).awaitTermination()


@command(_STREAM, OUTPUT, SETTINGS, MAPPINGS, FORMAT, SAVE_TO, ROWS)
def show_stream(spark: SparkSession, args: Namespace) -> None:
    """Print or save a streaming job's current output, with its appended changes merged."""
    deliver(_STREAMS[args.name](spark, args).read(), args)


@command(
    option("name", "one of: %(choices)s", choices=discover_queries(), metavar="NAME"),
    path("--data", "a folder that holds each input table as NAME.parquet"),
    SAVE_TO,
    ROWS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    deliver(discover_queries()[args.name](spark, args.data), args)


@command(_TABLE, ROWS)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print a preview of a stored table."""
    StoredTable(spark, args.table).read().show(args.rows, truncate=False)


@command(_TABLE)
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders a stored table no longer references, so they can be deleted."""
    for folder in StoredTable(spark, args.table).superseded():
        print(folder)


COMMANDS = (stream, show_stream, query, show, list_superseded)
