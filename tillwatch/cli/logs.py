"""Commands for log store ingestion, maintenance and queries."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from tillwatch.cli.arguments import (
    DELAY,
    FORMAT,
    OUTPUT,
    ROWS,
    SAVE_TO,
    command,
    deliver,
    datetime_option,
    option,
    path,
    print_tombstoned_folders,
    read_rows,
)
from tillwatch.logs import dashboard, search
from tillwatch.logs.store import RETENTION, LogStore

_STORE = path("--store", "the folder of the log store")
_START = datetime_option(
    "--start", "the start of the range, excluded; by default an hour before its end"
)
_END = datetime_option("--end", "the end of the range, included; by default now")
_PAIR_OPTION_KWARGS = {"nargs": 2, "action": "append", "default": []}


@command(path("--logs", "raw container output"), _STORE, FORMAT)
def ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Parse and label container logs, and add the new lines to the store."""
    LogStore(spark, args.store).ingest(
        read_rows(spark, args.logs, "container_logs", args.format)
    )


@command(
    _STORE,
    option("--keep-days", "the retention", type=float, default=RETENTION.days),
    datetime_option("--now", "the time from which the retention counts back"),
    DELAY,
    SAVE_TO,
    ROWS,
)
def maintain_logs(spark: SparkSession, args: Namespace) -> None:
    """Remove expired log lines and compact the small files in each daily partition."""
    now = args.now or datetime.now(UTC)
    retention = timedelta(days=args.keep_days)
    store = _open_existing_store(spark, args)
    deliver(store.maintain(now, retention).orderBy("log_date"), args)
    print_tombstoned_folders(store.lines, now, args)


@command(
    _STORE,
    OUTPUT,
    _START,
    _END,
    option(
        "--step",
        "seconds between the points of the two rate series",
        type=int,
        default=60,
    ),
)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write all nine panels of the log dashboard for a time range."""
    store, (start, end) = _open_existing_store(spark, args), _resolve_time_range(args)
    dashboard.refresh_dashboard(store, args.output, start, end)
    dashboard.refresh_series(store, args.output, start, end, args.step)


@command(
    _STORE,
    _START,
    _END,
    option(
        "--label",
        "a label and its exact value",
        metavar=("LABEL", "VALUE"),
        **_PAIR_OPTION_KWARGS,
    ),
    option(
        "--match",
        "a label and a regex for all of it",
        metavar=("LABEL", "REGEX"),
        **_PAIR_OPTION_KWARGS,
    ),
    option(
        "--text",
        "a text to look for; one of them suffices",
        action="append",
        default=[],
    ),
    SAVE_TO,
    ROWS,
)
def search_logs(spark: SparkSession, args: Namespace) -> None:
    """Search stored log lines by labels, text and time range, newest first."""
    lines = _open_existing_store(spark, args).lines.read()
    hits = search.search(
        lines, *_resolve_time_range(args), dict(args.label), dict(args.match), args.text
    )
    deliver(hits.orderBy(desc("log_time"), desc("log_id")), args)


COMMANDS = (ingest_logs, maintain_logs, refresh_dashboard, search_logs)


def _open_existing_store(spark: SparkSession, args: Namespace) -> LogStore:
    store = LogStore(spark, args.store)
    if not store.lines.exists():
        raise FileNotFoundError(f"there is no log store at {args.store}")
    return store


def _resolve_time_range(args: Namespace) -> tuple[datetime, datetime]:
    end = args.end or datetime.now(UTC)
    return args.start or end - timedelta(hours=1), end
