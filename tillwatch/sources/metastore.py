"""Register tables and views, with comments, in the Spark catalog and scan their metadata."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.functions.columns import sql_string_literal
from tillwatch.sources.files import Folder
from tillwatch.sources.inputs import SCHEMAS, create_local_dataframe
from tillwatch.sources.tables import StoredTable

Descriptions = Mapping[str, str]


class CatalogSchema:
    """A schema in the Spark catalog. Its tables are external, so DDL never modifies data files."""

    def __init__(self, spark: SparkSession, name: str):
        if not name.isidentifier():
            raise ValueError(f"not a schema name: {name!r}")
        self._spark, self.name = spark, name

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"`{self.name}`.`{table}`"

    def create_if_absent(self, folder: str) -> None:
        """Create the schema if it does not exist, with ``folder`` as its location."""
        location = sql_string_literal(Folder(self._spark, folder).path)
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.name}` LOCATION {location}"
        )

    def declare_view(
        self, view: str, query: str, comment: str, column_comments: Descriptions
    ) -> None:
        """Create or replace a view."""
        columns_ddl = ", ".join(
            _column_ddl_with_comment(name, column_comments)
            for name in self._spark.sql(query).columns
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} ({columns_ddl}) "
            f"COMMENT {sql_string_literal(comment)} AS {query}"
        )

    def declare_stored(
        self,
        table: str,
        stored_table: StoredTable,
        comment: str,
        column_comments: Descriptions,
    ) -> None:
        """Register an external table over only the committed folders of ``stored_table``."""
        schema = stored_table.read().schema
        folders = stored_table.folders()
        if not stored_table.partition_by and len(folders) == 1:
            self.declare_parquet(
                table,
                f"{stored_table.path}/{folders[0]}",
                schema,
                comment,
                column_comments,
            )
            return
        partition_columns = (
            [stored_table.partition_by, "write_id"]
            if stored_table.partition_by
            else ["write_id"]
        )
        schema = StructType([*schema, *StructType.fromDDL("write_id string")])
        self.declare_parquet(
            table,
            stored_table.path,
            schema,
            comment,
            column_comments,
            partition_columns,
        )
        if folders:
            partition_specs = " ".join(map(_partition_clause, folders))
            self._spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD {partition_specs}"
            )

    def declare_parquet(
        self,
        table: str,
        location: str,
        schema: StructType,
        comment: str,
        column_comments: Descriptions,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register an external table over Parquet files.

        If only the location of an unpartitioned table changes, it is altered in place and stays
        available to readers.
        """
        name, sql = self.qualified(table), self._spark.sql
        expected_columns = [
            (c.name, c.dataType.simpleString(), column_comments.get(c.name))
            for c in schema
        ]
        if self._spark.catalog.tableExists(name):
            entry = self._spark.catalog.getTable(name)
            if entry.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table; use another schema"
                )
            if not partition_by and (entry.description, self._columns(table)) == (
                comment,
                expected_columns,
            ):
                sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
                return
            sql(f"DROP TABLE {name}")
        columns_ddl = ", ".join(
            _column_ddl_with_comment(column, column_comments, data_type)
            for column, data_type, _ in expected_columns
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_ddl} "
            f"COMMENT {sql_string_literal(comment)} LOCATION {sql_string_literal(location)}"
        )

    def scan(
        self,
        tables: Sequence[str] | None = None,
        service: str = "spark",
        scanned_at: datetime | None = None,
    ) -> DataFrame:
        """Return catalog metadata for ``tables`` (default: all) as ``schema_scans`` rows.

        Scans of several schemas count as one scan of the service if they share ``scanned_at``.
        """
        catalog, scanned_at = self._spark.catalog, scanned_at or datetime.now(UTC)
        if tables is None:
            entries = [
                entry
                for entry in catalog.listTables(self.name)
                if not entry.isTemporary
            ]
        else:
            entries = [catalog.getTable(self.qualified(table)) for table in tables]
        rows = (
            (
                f"{service}.{self.name}.{entry.name}",
                service,
                "spark",
                scanned_at,
                "view" if entry.tableType == "VIEW" else "table",
                entry.description,
                [(*column, None) for column in self._columns(entry.name)],
            )
            for entry in entries
        )
        return create_local_dataframe(self._spark, rows, SCHEMAS["schema_scans"])

    def _columns(self, table: str) -> list[tuple[str, str, str | None]]:
        return [
            (
                column.name,
                column.dataType.simpleString(),
                column.metadata.get("comment"),
            )
            for column in self._spark.table(self.qualified(table)).schema
        ]


def _column_ddl_with_comment(
    column: str, column_comments: Descriptions, data_type: str = ""
) -> str:
    comment = (
        f"COMMENT {sql_string_literal(column_comments[column])}"
        if column in column_comments
        else ""
    )
    return f"`{column}` {data_type} {comment}"


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {sql_string_literal(value)}' for column, value in pairs)})"
