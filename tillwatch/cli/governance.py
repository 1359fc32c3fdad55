"""Commands for the data catalog, documentation and lineage."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillwatch.catalog.manifest import build_documentation
from tillwatch.catalog.scans import Catalog
from tillwatch.catalog.search import SearchIndex
from tillwatch.cli.arguments import (
    FORMAT,
    ROWS,
    SAVE_TO,
    command,
    deliver,
    option,
    path,
    read_rows,
)
from tillwatch.lineage.analysis import get_dataset_lineage
from tillwatch.lineage.store import LineageStore
from tillwatch.operators.joins import union_all
from tillwatch.sources.databases import scan_database
from tillwatch.sources.inputs import create_local_dataframe
from tillwatch.sources.metastore import CatalogSchema
from tillwatch.sources.tables import StoredTable

_CATALOG = path("--catalog", "the folder of the catalog")
_GRAPH = path("--graph", "the folder of the lineage graph")
_LIST_OPTION_KWARGS = {"action": "append", "default": []}


@command(
    _CATALOG,
    option("--scans", "stored schema scans", metavar="PATH", **_LIST_OPTION_KWARGS),
    option(
        "--spark-schema",
        "a schema of Spark's catalog to scan now",
        metavar="NAME",
        **_LIST_OPTION_KWARGS,
    ),
    option(
        "--database",
        "a database to scan now",
        nargs=2,
        metavar=("SERVICE", "URL"),
        **_LIST_OPTION_KWARGS,
    ),
    FORMAT,
)
def harvest_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge schema scans into the catalog, soft-deleting tables that no longer exist."""
    now = datetime.now(UTC)
    scans = [
        *(
            read_rows(spark, location, "schema_scans", args.format)
            for location in args.scans
        ),
        *(
            CatalogSchema(spark, name).scan(scanned_at=now)
            for name in args.spark_schema
        ),
        *(scan_database(spark, url, service, now) for service, url in args.database),
    ]
    if not scans:
        raise ValueError("name at least one of --scans, --spark-schema and --database")
    Catalog(spark, args.catalog).harvest(union_all(scans))


@command(_CATALOG, path("--manifest", "the declared tables"), FORMAT)
def generate_docs(spark: SparkSession, args: Namespace) -> None:
    """Build the documentation and search index from the catalog and manifest."""
    tables = Catalog(spark, args.catalog).current()
    nodes = read_rows(spark, args.manifest, "model_nodes", args.format)
    docs_table = StoredTable(spark, f"{args.catalog}/docs", file_format="json")
    docs_table.replace(build_documentation(nodes, tables))
    SearchIndex(spark, args.catalog).build(tables, nodes)


@command(
    option("question", "free text; typing errors are tolerated"),
    _CATALOG,
    SAVE_TO,
    ROWS,
)
def search_catalog(spark: SparkSession, args: Namespace) -> None:
    """List the tables most relevant to a search query."""
    query_df = create_local_dataframe(spark, [(args.question,)], "question string")
    deliver(
        SearchIndex(spark, args.catalog)
        .search(query_df, args.rows)
        .orderBy("position"),
        args,
    )


@command(path("--events", "run events"), _GRAPH, FORMAT)
def ingest_lineage(spark: SparkSession, args: Namespace) -> None:
    """Merge the inputs and outputs of completed runs into the lineage graph."""
    events = read_rows(spark, args.events, "lineage_events", args.format)
    LineageStore(spark, args.graph).ingest(events)


@command(
    option("dataset", "the full name of a dataset", nargs="+"), _GRAPH, SAVE_TO, ROWS
)
def trace_lineage(spark: SparkSession, args: Namespace) -> None:
    """List all datasets upstream and downstream of the given datasets, with their depth."""
    edges = LineageStore(spark, args.graph).read()
    datasets = create_local_dataframe(spark, zip(args.dataset), "dataset string")
    lineage = get_dataset_lineage(edges, datasets)
    deliver(lineage.orderBy("dataset", "direction", "depth", "related"), args)


COMMANDS = (
    harvest_catalog,
    generate_docs,
    search_catalog,
    ingest_lineage,
    trace_lineage,
)
