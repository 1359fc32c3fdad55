"""Input tables and their explicit schemas. Schemas are never inferred."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.times import from_micros

_TRANSACTION_SCHEMA_TEMPLATE = (
    "transaction_id string, pos_id string, product_id string, product_name string, "
    "category string, quantity {quantity}, unit_price decimal(15,2), total_amount decimal(15,2), "
    "region string, store_type string, event_time timestamp"
)

SCHEMAS = {
    "pos_transactions": _TRANSACTION_SCHEMA_TEMPLATE.format(quantity="smallint")
    + ", insert_time timestamp",
    "pos_feed": "feed_id bigint, received_at timestamp, "
    + _TRANSACTION_SCHEMA_TEMPLATE.format(quantity="int"),
    "product_master": (
        "product_id string, product_name string, category string, list_price decimal(15,2)"
    ),
    "container_logs": (
        "log_id bigint, container_name string, compose_project string, compose_service string, "
        "received_at timestamp, envelope string"
    ),
    "statsd_lines": "line_id bigint, exporter string, received_at timestamp, raw_line string",
    "metric_mappings": (
        "rule_order bigint, name_pattern string, metric string, label_names array<string>, "
        "buckets array<double>"
    ),
    "metric_samples": (
        "target_name string, scrape_job string, metric string, dag_id string, "
        "scraped_at timestamp, sample_value double"
    ),
    "alert_posts": (
        "post_id bigint, received_at timestamp, alertname string, severity string, "
        "subject string, project string, post_status string, "
        "annotations struct<summary string, description string, runbook string, dashboard string>"
    ),
    "silences": (
        "silence_id bigint, "
        "matchers array<struct<label_name string, match_op string, label_value string>>, "
        "starts_at timestamp, ends_at timestamp, reason string"
    ),
    "task_runs": (
        "attempt_id bigint, dag_id string, run_id string, scheduled_at timestamp, "
        "task_id string, try_number int, task_state string, started_at timestamp, "
        "ended_at timestamp"
    ),
    "model_nodes": (
        "table_fqn string, node_kind string, built_as string, tags array<string>, "
        "depends_on array<string>, description string, "
        "field_docs array<struct<field_name string, description string, tests array<string>>>"
    ),
    "schema_scans": (
        "table_fqn string, service_name string, engine_name string, scanned_at timestamp, "
        "table_kind string, description string, table_fields "
        "array<struct<field_name string, data_type string, description string, refers_to string>>"
    ),
    "lineage_events": "event_id bigint, received_at timestamp, payload string",
}

# Supported input formats and their reader options. Malformed JSON records fail the job.
FORMATS = {"parquet": {}, "orc": {}, "json": {"mode": "FAILFAST"}}


def input_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_with_schema(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the declared schema of ``table``."""
    return spark.read.load(path, file_format, SCHEMAS[table], **FORMATS[file_format])


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, input_path(data_dir, table), table)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side config or metadata without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum timestamp in ``column``, or the Unix epoch if ``df`` is empty."""
    return from_micros(df.select(unix_micros(F.max(column))).first()[0] or 0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with so few partitions that parsing it would leave most cores idle.

    Large inputs already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
