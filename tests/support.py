"""Test helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.inputs import SCHEMAS, create_local_dataframe, input_path

START = datetime(2026, 7, 1, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_transaction(transaction_id: str | None, **overrides) -> dict:
    """Build a valid transaction for the source table, or for the feed if given a ``feed_id``."""
    return {
        "transaction_id": transaction_id,
        "pos_id": "POS_1",
        "product_id": "SKU_1",
        "product_name": "Milk",
        "category": "dairy",
        "quantity": 2,
        "unit_price": Decimal(50),
        "total_amount": Decimal(100),
        "region": "HN",
        "store_type": "supermarket",
        "event_time": at(),
        "received_at": at(),
    } | overrides


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return create_local_dataframe(
        spark, ([row.get(column) for column in columns] for row in rows), SCHEMAS[table]
    )


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        df = create_input_df(spark, table, tables.get(table, []))
        pq.write_table(df.toArrow(), input_path(data_dir, table))
    return str(data_dir)


def read_input_records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table in ``data_dir`` as dicts."""
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in collect_records(df.select(*columns or ["*"]))
    )


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_tuples(df, column)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last, as their rounding may differ."""

    def get_sort_key(row):
        return sorted(
            (isinstance(v, float), i, v is None, v) for i, v in enumerate(row)
        )

    return sorted(rows, key=get_sort_key)


@contextmanager
def broadcasts_off(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(tuple(r.values()) for r in t.to_pylist()) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_near_rank(estimate, sorted_values: list, quantile: float) -> None:
    """Assert that an approximate percentile is within 1% rank error of the exact value."""
    count = len(sorted_values)
    min_rank = max(1, math.floor((quantile - 0.01) * count))
    max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
