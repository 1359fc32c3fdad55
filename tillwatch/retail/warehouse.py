"""Publish models to a Spark catalog schema and read back their metadata."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, posexplode, substring_index
from pyspark.sql.types import StructType

from tillwatch.retail.models import SOURCE, Model
from tillwatch.retail.staging import StagingConfig
from tillwatch.sources.files import Folder
from tillwatch.sources.inputs import SCHEMAS, input_path
from tillwatch.sources.metastore import CatalogSchema
from tillwatch.sources.scratch import is_scratch, scratch_folder
from tillwatch.sources.tables import StoredTable

OUTPUT_SCHEMA = "analytics"


class Warehouse:
    """A catalog schema, created if absent, whose tables are stored under ``folder``.

    ``source`` is the path to the transactions: either plain Parquet or a table written by the feed
    loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: str,
        source_ddl: str = SCHEMAS["pos_transactions"],
        schema: str = OUTPUT_SCHEMA,
        staging: StagingConfig = StagingConfig(),
    ):
        # Fail fast: the catalog would treat a missing source as empty, producing empty marts.
        Folder(spark, source).require()
        self.spark, self.folder = spark, str(folder)
        self.schema = CatalogSchema(spark, schema)
        self._source = source
        self._source_columns = source_ddl
        self._staging = staging
        self._declared: set[str] = set()
        self.schema.create_if_absent(self.folder)

    def table(self, name: str, **layout) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(self.spark, f"{self.folder}/{name}", **layout)

    def build(self, model: Model, *metrics: Column) -> dict:
        """Rebuild a model and return ``metrics``, a set of named aggregates over its rows.

        For tables, metrics are observed during the write, and the catalog entry is updated only
        after the write completes.
        """
        if model.built_as != "table":
            self.declare(model)
            return self.read(model).select(*metrics).first().asDict() if metrics else {}
        df = model.build(self.read(model.parent))
        observation = Observation()
        self.table(model.name).replace(
            df.observe(observation, *metrics) if metrics else df
        )
        self.declare(model)
        return observation.get if metrics else {}

    def declare(self, model: Model) -> None:
        """Register the source or a built model in the catalog, with table and column comments."""
        comments = model.description, {
            field.name: field.description for field in model.fields
        }
        if model.built_as == "view":
            view_sql = self._staging.view_text(self._entry(model.parent))
            self.schema.declare_view(model.name, view_sql, *comments)
        elif model.built_as == "table":
            self.schema.declare_stored(model.name, self.table(model.name), *comments)
        elif (source_table := StoredTable(self.spark, self._source)).exists():
            self.schema.declare_stored(SOURCE.name, source_table, *comments)
        else:
            source_schema = StructType.fromDDL(self._source_columns)
            self.schema.declare_parquet(
                SOURCE.name, source_table.path, source_schema, *comments
            )
        self._declared.add(model.name)

    def read(self, model: Model) -> DataFrame:
        """Read the source or a built model through the catalog."""
        return self.spark.table(self._entry(model))

    def describe(self, models: Iterable[Model]) -> DataFrame:
        """Return catalog metadata for ``models``, one row per column."""
        models = list(models)
        for model in models:
            self._entry(model)
        return (
            self.schema.scan([model.name for model in models])
            .select("*", posexplode("table_fields").alias("index", "field"))
            .select(
                substring_index("table_fqn", ".", -1).alias("model"),
                col("field.field_name").alias("column_name"),
                (col("index") + 1).alias("ordinal"),
                "table_kind",
                "field.data_type",
                col("description").alias("table_comment"),
                "field.description",
            )
        )

    def _entry(self, model: Model) -> str:
        """Return the model's qualified name, registering the model on first use.

        The catalog entry may have been lost since the model was built.
        """
        if model.name not in self._declared:
            self.declare(model)
        return self.schema.qualified(model.name)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    staging: StagingConfig = StagingConfig(),
    source: str = "pos_transactions",
) -> Warehouse:
    """Create an empty warehouse in scratch space over the transactions in ``data_dir``.

    If a non-scratch warehouse already uses ``schema``, the name gets a suffix to avoid modifying it.
    """
    schema_exists = spark.catalog.databaseExists(schema)
    if schema_exists and not is_scratch(
        spark, spark.catalog.getDatabase(schema).locationUri
    ):
        schema = f"{schema}_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, schema)
    source_path = input_path(data_dir, source)
    return Warehouse(spark, folder, source_path, SCHEMAS[source], schema, staging)
