"""JDBC readers for the source table and for the schema metadata that feeds the catalog.

The database's JDBC driver must be on Spark's classpath.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    sort_array,
)
from pyspark.sql.types import StructType

from tillwatch.functions.columns import map_lookup, make_struct
from tillwatch.functions.times import timestamp_literal
from tillwatch.sources.inputs import SCHEMAS, create_local_dataframe

# Standard information_schema table types, and the schemas that contain no user tables.
_TABLE_KINDS = {
    "BASE TABLE": "table",
    "VIEW": "view",
    "MATERIALIZED VIEW": "materialized_view",
}
_SYSTEM_SCHEMAS = ("information_schema", "pg_catalog", "system")

# Engine-specific queries for comments and foreign keys, which the tables and columns views omit.
_METADATA_QUERIES = {
    "postgres": """
        SELECT n.nspname AS table_schema, t.relname AS table_name,
               coalesce(a.attname, '') AS column_name, d.description, '' AS target
        FROM pg_description d
        JOIN pg_class t ON t.oid = d.objoid AND d.classoid = 'pg_class'::regclass
        JOIN pg_namespace n ON n.oid = t.relnamespace
        LEFT JOIN pg_attribute a ON a.attrelid = t.oid AND a.attnum = d.objsubid
        UNION ALL
        SELECT k.table_schema, k.table_name, k.column_name, '',
               concat_ws('.', u.table_schema, u.table_name, u.column_name)
        FROM information_schema.referential_constraints r
        JOIN information_schema.key_column_usage k USING (constraint_schema, constraint_name)
        JOIN information_schema.key_column_usage u
          ON u.constraint_schema = r.unique_constraint_schema
         AND u.constraint_name = r.unique_constraint_name
         AND u.ordinal_position = k.position_in_unique_constraint""",
    "clickhouse": """
        SELECT database AS table_schema, name AS table_name, '' AS column_name,
               comment AS description, '' AS target
        FROM system.tables
        UNION ALL SELECT database, table, name, comment, '' FROM system.columns""",
}


def read_transactions(
    spark: SparkSession,
    url: str,
    table: str = "public.pos_transactions",
    time_column: str = "timestamp",
    num_partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the full transactions table in parallel, range-partitioned on ``time_column``."""
    options = {"url": url, "dbtable": table, "fetchsize": "10000", **(properties or {})}
    bounds_query = f'(SELECT min("{time_column}") AS first, max("{time_column}") AS last FROM {table}) ends'
    bounds_df = spark.read.load(format="jdbc", **options | {"dbtable": bounds_query})
    lower, upper = bounds_df.select(
        *(col(c).cast("string") for c in bounds_df.columns)
    ).first()
    if lower:
        options |= {
            "partitionColumn": time_column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": str(num_partitions),
        }
    return as_transactions(spark.read.load(format="jdbc", **options), time_column)


def as_transactions(df: DataFrame, time_column: str) -> DataFrame:
    """Rename and cast a database table's columns to match the ``pos_transactions`` schema."""
    renamed_df = df.withColumnRenamed(time_column, "event_time")
    return renamed_df.to(StructType.fromDDL(SCHEMAS["pos_transactions"]))


def scan_database(
    spark: SparkSession,
    url: str,
    service: str,
    scanned_at: datetime,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan a database's ``information_schema`` and return ``schema_scans`` rows.

    Descriptions and foreign keys are included where the engine provides them.
    """
    engine = url.split(":")[1].replace("postgresql", "postgres")

    def read_jdbc(dbtable: str) -> DataFrame:
        return spark.read.jdbc(url, dbtable, properties=dict(properties or {}))

    tables_df, columns_df = (
        read_jdbc(f"information_schema.{view}") for view in ("tables", "columns")
    )
    metadata_df = (
        read_jdbc(f"({_METADATA_QUERIES[engine]}) AS notes")
        if engine in _METADATA_QUERIES
        else None
    )
    return build_schema_scan(
        tables_df, columns_df, service, engine, scanned_at, metadata_df
    )


def build_schema_scan(
    tables_df: DataFrame,
    columns_df: DataFrame,
    service: str,
    engine: str,
    scanned_at: datetime,
    metadata_df: DataFrame | None = None,
) -> DataFrame:
    """Join the ``information_schema`` tables and columns views into ``schema_scans`` rows.

    ``metadata_df`` adds a ``description`` or a foreign key ``target`` (``schema.table.column``) to
    a column, or to the table itself when ``column_name`` is empty. If there are multiple values,
    the minimum is used.
    """
    table_keys = ["table_schema", "table_name"]
    column_keys = [*table_keys, "column_name"]
    if metadata_df is None:
        fields = ", ".join(
            f"{name} string" for name in (*column_keys, "description", "target")
        )
        metadata_df = create_local_dataframe(tables_df.sparkSession, [], fields)
    metadata_df = metadata_df.groupBy(*column_keys).agg(
        *(
            F.min(nullif(name, lit(""))).alias(name)
            for name in ("description", "target")
        )
    )
    columns_df = columns_df.select(*column_keys, "ordinal_position", "data_type").join(
        metadata_df, column_keys, "left"
    )
    table_metadata_df = metadata_df.where("column_name = ''")
    tables_df = tables_df.select(*table_keys, "table_type").join(
        table_metadata_df, table_keys, "left"
    )
    field = make_struct(
        field_name=col("column_name"),
        data_type=col("data_type"),
        description=col("description"),
        refers_to=concat(lit(f"{service}."), "target"),
    )
    sorted_fields = sort_array(
        collect_list(make_struct(place=col("ordinal_position"), field=field))
    )
    fields = columns_df.groupBy(*table_keys).agg(
        sorted_fields["field"].alias("table_fields")
    )
    return (
        tables_df.where(~F.lower("table_schema").isin(*_SYSTEM_SCHEMAS))
        .join(fields, table_keys, "left")
        .select(
            concat_ws(".", lit(service), *table_keys).alias("table_fqn"),
            lit(service).alias("service_name"),
            lit(engine).alias("engine_name"),
            timestamp_literal(scanned_at).alias("scanned_at"),
            map_lookup("table_type", _TABLE_KINDS).alias("table_kind"),
            "description",
            "table_fields",
        )
    )
