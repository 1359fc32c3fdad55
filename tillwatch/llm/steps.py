"""Building blocks for operators that take several Spark jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import pmod, xxhash64

from tillwatch.functions.columns import Aggregate
from tillwatch.sources.scratch import scratch_folder, temporary_scratch
from tillwatch.sources.shipping import ship_package

# Every job of a step ends in a written table, so its shuffle files are never read again.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame write its result to the shared folder, and clean up.

    The result outlives any executor. The step's own shuffles and intermediate tables are gone when
    it returns, so a chain of steps needs the disk of its largest one and not their sum.
    """

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        ship_package(spark)
        path = scratch_folder(spark, step.__name__.strip("_"))
        with temporary_scratch(spark), _temporary_conf(spark, _STEP_SETTINGS):
            result = step(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Over how many tasks the session of ``rows`` spreads a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_document_results(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a row of findings each, of which there are about as many as documents.

    Such a table compresses so well that its size on disk must not decide on a broadcast. Hashing
    each partition of it also spares the texts a sort.
    """
    return docs.join(findings.hint("shuffle_hash"), "doc_id", how)


def with_salted_aggregates(
    rows: DataFrame, key: str, spread_by: str, **totals: tuple[Aggregate, Column]
) -> DataFrame:
    """Give each row the sums, minima or maxima of its non-null ``key``, however hot that is.

    Each total is ``(function, value)``. A key is salted by ``spread_by``, and only one row per salt
    meets the rest of its key.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), get_shuffle_partitions(rows))
    )
    parts = salted.groupBy(key, "_salt").agg(
        *(function(value).alias(name) for name, (function, value) in totals.items())
    )
    whole = Window.partitionBy(key)
    merged = {
        name: function(name).over(whole) for name, (function, _) in totals.items()
    }
    return salted.join(parts.withColumns(merged), [key, "_salt"]).drop("_salt")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
