"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.quality import profiles
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.tables import StoredTable


def quality_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, negative totals and incorrect totals in the feed, per received date."""
    return profiles.run_daily_checks(read_input(spark, data_dir, "pos_feed"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column's nulls, approximate distinct count and string lengths."""
    return profiles.profile_columns(read_input(spark, data_dir, "pos_feed"))
