"""Product master CSV import and export, and comparison against POS transactions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.tables import StoredTable

_PRODUCT_SCHEMA = SCHEMAS["product_master"]

# RFC 4180: a header line, and quotes doubled inside quoted values.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str = _PRODUCT_SCHEMA
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a missing or wrong header or malformed value."""
    if spark.read.text(path).where("trim(value) != ''").isEmpty():
        raise ValueError(f"{path} has no header line")
    # Spark reads "" as null by default, so set nullValue to a sentinel that no file contains.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        nullValue=null_sentinel,
        **_CSV_OPTIONS,
    )


def refresh_from_csv(
    table: StoredTable, path: str, schema: str = _PRODUCT_SCHEMA
) -> None:
    """Overwrite a lookup table from a CSV file. An invalid file leaves the table unchanged."""
    table.replace(read_csv(table.spark, path, schema))


def compare_with_master(source_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Compare each sold combination of product ID, name and category with the product master."""
    product_cols = ["product_id", "product_name", "category"]
    sales_df = source_df.groupBy(*product_cols).agg(
        count("*").alias("transactions"), F.sum("total_amount").alias("revenue")
    )
    lookup_df = master_df.selectExpr(
        "product_id", "product_name AS master_name", "category AS master_category"
    )
    name_differs = col("product_name") != col("master_name")
    category_differs = col("category") != col("master_category")
    match_status = (
        when(isnull("master_name"), "unknown_product")
        .when(name_differs & category_differs, "both_differ")
        .when(name_differs, "name_differs")
        .when(category_differs, "category_differs")
        .otherwise("match")
    )
    return (
        sales_df.join(lookup_df, "product_id", "left")
        .withColumn("verdict", match_status)
        .select(
            *product_cols,
            "master_name",
            "master_category",
            "verdict",
            "transactions",
            "revenue",
        )
    )
