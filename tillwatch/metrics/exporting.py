"""Export job that aggregates raw metric lines and publishes them as series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.metrics.histograms import aggregate_by_bucket, cumulative_buckets
from tillwatch.metrics.mapping import map_names
from tillwatch.metrics.statsd import merge_into_series, drop_reason, parse_lines
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable


class SeriesExporter:
    """Publish the ``series``, ``histograms`` and ``dropped`` tables under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.series = StoredTable(spark, f"{base_dir}/series")
        self.histograms = StoredTable(spark, f"{base_dir}/histograms")
        self.dropped = StoredTable(spark, f"{base_dir}/dropped")

    def publish(self, lines: DataFrame, mappings: DataFrame) -> None:
        """Overwrite all three tables from a single pass over ``lines``. Reruns are idempotent."""
        bucket_aggregates = materialize(
            aggregate_by_bucket(map_names(parse_lines(lines), mappings))
        )
        self.series.replace(merge_into_series(bucket_aggregates))
        self.histograms.replace(cumulative_buckets(bucket_aggregates))
        self.dropped.replace(
            bucket_aggregates.where("metric IS NULL")
            .groupBy("exporter", drop_reason())
            .agg(F.sum("observations").alias("lines"))
        )
