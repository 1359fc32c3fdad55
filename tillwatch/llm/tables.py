"""Corpus table schemas and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from tillwatch.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value per key.

    The key column is checked for duplicates first, so full rows are only shuffled when necessary.
    """
    df = df.withColumn(key, col(key).cast("bigint")).where(col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").count():
        return df
    sort_key = struct(order_by, to_json(struct("*")))
    return (
        df.groupBy(key).agg(max_by(struct("*"), sort_key).alias("row")).select("row.*")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)
