"""Build the table catalog by merging schema scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import last_row
from tillwatch.sources.tables import StoredTable

_METADATA_COLUMNS = [
    "service_name",
    "engine_name",
    "table_kind",
    "description",
    "table_fields",
]


def get_current_tables(scans: DataFrame, *columns: str) -> DataFrame:
    """Return ``table_fqn`` and ``columns`` for tables last seen in their service's latest scan.

    Rows from older scans only need their timestamp, so their payload is nulled before the shuffle.
    """
    payload = when(col("scanned_at") == col("last_scan"), struct(*columns))
    versions = lookup_join(scans, _latest_scan_times(scans), ["service_name"]).select(
        "table_fqn", "scanned_at", payload.alias("content")
    )
    latest = last_row(versions, ["table_fqn"], "scanned_at")
    return latest.where("content IS NOT NULL").select("table_fqn", "content.*")


class Catalog:
    """The latest metadata of every table ever scanned. Dropped tables are soft-deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.services = StoredTable(spark, f"{folder}/services")
        self.tables = StoredTable(spark, f"{folder}/tables")

    def harvest(self, scans: DataFrame) -> None:
        """Upsert scans into the catalog. The merge is idempotent and order-independent."""
        service_scans = scans.select("service_name", "scanned_at")
        if self.services.exists():
            service_scans = service_scans.union(self.services.read())
        self.services.replace(_latest_scan_times(service_scans))

        versions = scans.selectExpr(
            "table_fqn",
            *_METADATA_COLUMNS,
            "scanned_at AS first_seen",
            "scanned_at AS last_seen",
        )
        if self.tables.exists():
            versions = versions.unionByName(self.tables.read().drop("is_deleted"))
        tables = (
            versions.groupBy("table_fqn")
            .agg(
                max_by(struct(*_METADATA_COLUMNS), "last_seen").alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("table_fqn", "latest.*", "first_seen", "last_seen")
        )
        self.tables.replace(
            lookup_join(tables, self.services.read(), ["service_name"]).selectExpr(
                *tables.columns, "last_seen < last_scan AS is_deleted"
            )
        )

    def current(self) -> DataFrame:
        """Return the non-deleted tables, for use in consistency checks, search and documentation."""
        return self.tables.read().where("NOT is_deleted")

    def columns(self) -> DataFrame:
        """Return one row per column; a table without columns has one row with ordinal 0."""
        return (
            self.tables.read()
            .select("*", posexplode_outer("table_fields").alias("index", "field"))
            .select(
                "table_fqn",
                zeroifnull(col("index") + 1).alias("ordinal"),
                "service_name",
                "engine_name",
                "table_kind",
                col("description").alias("table_description"),
                "field.field_name",
                "field.data_type",
                col("field.description").alias("field_description"),
                "first_seen",
                "last_seen",
                "is_deleted",
            )
        )


def _latest_scan_times(scans: DataFrame) -> DataFrame:
    return scans.groupBy("service_name").agg(F.max("scanned_at").alias("last_scan"))
