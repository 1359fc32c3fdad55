"""Commands for loading source data, building marts and running data quality tests."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tillwatch.cli.arguments import (
    FORMAT,
    OUTPUT,
    command,
    datetime_option,
    option,
    path,
    read_rows,
)
from tillwatch.plans.daily import RETRY_DELAY_SECONDS, DailyRun
from tillwatch.plans.monitoring import MonitoredDailyRun
from tillwatch.quality.suite import raise_on_failure, run_suite
from tillwatch.retail import products
from tillwatch.retail.loading import SourceTable
from tillwatch.retail.marts import IncrementalMart
from tillwatch.retail.models import MARTS, SOURCE
from tillwatch.retail.reports import revenue_by_region
from tillwatch.retail.staging import StagingConfig
from tillwatch.retail.warehouse import OUTPUT_SCHEMA, Warehouse
from tillwatch.sources.databases import read_transactions
from tillwatch.sources.inputs import get_max_timestamp
from tillwatch.sources.tables import StoredTable

_SOURCE = path(
    "--source", "the transactions: Parquet, or the table that the loads keep"
)
_SCHEMA = option("--schema", "the catalog schema to publish in", default=OUTPUT_SCHEMA)
_TAGS = option(
    "--tag", "only the models with this tag; can be repeated", action="append"
)
_KEYED = option(
    "--keyed-source", "trust that no id is missing; reads less", action="store_true"
)
_MARTS = {mart.name: mart for mart in MARTS}


@command(
    path("--source", "files of transactions, or their database's JDBC URL"),
    OUTPUT,
    FORMAT,
)
def mirror_source(spark: SparkSession, args: Namespace) -> None:
    """Insert transactions that are not yet in the stored source table."""
    if args.source.startswith("jdbc:"):
        transactions = read_transactions(spark, args.source)
    else:
        transactions = read_rows(spark, args.source, "pos_transactions", args.format)
    SourceTable(spark, args.output).mirror(transactions)


@command(
    path("--feed", "the transaction messages"),
    OUTPUT,
    option("--strict", "also refuse amounts that aren't positive", action="store_true"),
    _SCHEMA,
    FORMAT,
)
def load_feed(spark: SparkSession, args: Namespace) -> None:
    """Insert the feed's new transactions into the source table and quarantine invalid records."""
    source = SourceTable(spark, args.output)
    feed = read_rows(spark, args.feed, "pos_feed", args.format)
    if args.strict:
        source.load_strictly(feed).groupBy("outcome").count().orderBy("outcome").show()
    else:
        source.bootstrap(feed)
    warehouse = Warehouse(spark, args.output, source.table.path, schema=args.schema)
    revenue_by_region(warehouse.read(SOURCE)).show()


@command(path("--csv", "the product list"), OUTPUT)
def load_products(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the product master table from a CSV file."""
    products.refresh_from_csv(
        StoredTable(spark, f"{args.output}/product_master"), args.csv
    )


@command(
    _SOURCE,
    OUTPUT,
    path("--products", "a product list in CSV to load first", required=False),
    _TAGS,
    _SCHEMA,
    option(
        "--min-date",
        "stage no earlier purchases",
        type=date.fromisoformat,
        metavar="DATE",
    ),
    _KEYED,
    option("--run-id", "the run's name; give it again to resume the run"),
    option(
        "--take-over", "end the claim of a run whose process died", action="store_true"
    ),
    option(
        "--retry-delay",
        "seconds before a retry",
        type=float,
        default=RETRY_DELAY_SECONDS,
    ),
    option(
        "--monitor",
        "also store the run's metrics and alert on them",
        action="store_true",
    ),
)
def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Build, test and document staging and both marts. A failed test blocks subsequent steps."""
    staging = StagingConfig(min_date=args.min_date, keyed_source=args.keyed_source)
    warehouse = Warehouse(
        spark, args.output, args.source, schema=args.schema, staging=staging
    )
    products_df = products.read_csv(spark, args.products) if args.products else None
    run = DailyRun(warehouse, products_df, args.tag, args.run_id)
    try:
        job = MonitoredDailyRun(run) if args.monitor else run
        job.run(retry_delay_seconds=args.retry_delay, take_over=args.take_over)
    finally:
        run.state.steps().show(truncate=80)


@command(_SOURCE, OUTPUT, _TAGS, FORMAT)
def run_tests(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality tests declared for the source and its models, and store the results."""
    sources = {SOURCE.name: read_rows(spark, args.source, SOURCE.name, args.format)}
    results = run_suite(
        sources, StoredTable(spark, f"{args.output}/suite_results"), args.tag
    )
    results.show(results.count(), truncate=False)
    raise_on_failure(results)


@command(
    option("mart", "which mart", choices=_MARTS),
    _SOURCE,
    OUTPUT,
    datetime_option("--up-to", "take in the rows inserted by then; by default all"),
    _KEYED,
    FORMAT,
)
def refresh_mart(spark: SparkSession, args: Namespace) -> None:
    """Refresh a mart incrementally, rebuilding only the date partitions that have new rows."""
    source_df = read_rows(spark, args.source, SOURCE.name, args.format)
    mart_path = f"{args.output}/{args.mart}_by_date"
    staging = StagingConfig(keyed_source=args.keyed_source)
    mart = IncrementalMart(spark, mart_path, _MARTS[args.mart].build, staging)
    rebuilt_dates = mart.refresh(
        source_df, args.up_to or get_max_timestamp(source_df, "insert_time")
    )
    print(f"rebuilt {len(rebuilt_dates)} dates")


COMMANDS = (mirror_source, load_feed, load_products, daily_run, run_tests, refresh_mart)
