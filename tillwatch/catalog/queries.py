"""Catalog queries over a folder of input tables. Queries that persist results use scratch space."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.catalog import consistency, manifest
from tillwatch.catalog.scans import Catalog, get_current_tables
from tillwatch.catalog.search import search_tables
from tillwatch.functions.times import timestamp_literal
from tillwatch.sources.inputs import get_max_timestamp, read_input
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.tables import StoredTable

_SEARCH_TERMS = ("revenue", "region", "tổng hợp")
_TAGS = ("staging", "mart", "daily")


def _read_current_tables(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_current_tables(
        read_input(spark, data_dir, "schema_scans"), *columns, "table_fields"
    )


def catalog_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week of scans into a catalog built from earlier scans and return its columns."""
    scans = read_input(spark, data_dir, "schema_scans")
    week_ago = timestamp_literal(
        get_max_timestamp(scans, "scanned_at") - timedelta(weeks=1)
    )
    catalog = Catalog(spark, scratch_folder(spark, "catalog"))
    catalog.harvest(scans.where(col("scanned_at") <= week_ago))
    catalog.harvest(scans.where(col("scanned_at") > week_ago))
    return catalog.columns()


def catalog_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive scans of each table."""
    return consistency.detect_schema_changes(
        read_input(spark, data_dir, "schema_scans")
    )


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each foreign key's target exists and has the same type."""
    return consistency.validate_foreign_keys(_read_current_tables(spark, data_dir))


def catalog_mirror_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between mirrors of a table."""
    return consistency.find_mirror_mismatches(_read_current_tables(spark, data_dir))


def catalog_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = _SEARCH_TERMS
) -> DataFrame:
    """Return the current tables whose name, description or columns contain a search term."""
    return search_tables(
        _read_current_tables(spark, data_dir, "engine_name", "description"), terms
    )


def docs_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the docs as JSON and return them, marking fields as documented, undocumented or missing."""
    nodes = read_input(spark, data_dir, "model_nodes")
    docs = StoredTable(spark, scratch_folder(spark, "docs"), file_format="json")
    docs.replace(
        manifest.build_documentation(nodes, _read_current_tables(spark, data_dir))
    )
    return docs.read()


def docs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documented and tested fields of the declared tables per schema."""
    nodes = read_input(spark, data_dir, "model_nodes")
    return manifest.compute_docs_coverage(
        manifest.build_documentation(nodes, _read_current_tables(spark, data_dir))
    )


def model_tag_selection(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = _TAGS
) -> DataFrame:
    """Return each tag's models, with counts of their tests and of inputs in and outside the selection."""
    return manifest.select_by_tag(read_input(spark, data_dir, "model_nodes"), tags)


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared table's build wave, flagging tables blocked by a dependency cycle."""
    return manifest.compute_build_order(read_input(spark, data_dir, "model_nodes"))
