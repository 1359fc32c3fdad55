"""Metric queries over a directory of input tables. Queries that write data use scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.metrics import histograms, ranges, samples, statsd
from tillwatch.metrics.exporting import SeriesExporter
from tillwatch.sources.inputs import get_max_timestamp, read_input
from tillwatch.sources.scratch import scratch_folder


def _read_lines_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table)
        for table in ("statsd_lines", "metric_mappings")
    ]


def _read_mapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return statsd.map_lines(*_read_lines_and_rules(spark, data_dir))


def statsd_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every labelled series and return the published values."""
    exporter = SeriesExporter(spark, scratch_folder(spark, "series"))
    exporter.publish(*_read_lines_and_rules(spark, data_dir))
    return exporter.series.read()


def statsd_mapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped line as a typed observation."""
    return statsd.observations(_read_mapped_lines(spark, data_dir))


def statsd_dropped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed and unmapped lines to help identify missing rules."""
    return statsd.find_dropped_names(*_read_lines_and_rules(spark, data_dir))


def metric_histogram_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative bucket counts for each timer series, using its rule's bucket bounds."""
    bucket_aggs = histograms.aggregate_timer_buckets(
        _read_mapped_lines(spark, data_dir), ["exporter", "metric", "labels"]
    )
    return histograms.cumulative_buckets(bucket_aggs)


def duration_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 durations from buckets merged across all exporters."""
    bucket_aggs = histograms.aggregate_timer_buckets(
        _read_mapped_lines(spark, data_dir), ["metric", "labels"]
    )
    return histograms.bucket_quantiles(bucket_aggs)


def task_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per DAG and task, more precisely than the buckets allow."""
    return histograms.task_duration_quantiles(
        read_input(spark, data_dir, "statsd_lines")
    )


def metric_scrape_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters and gauges as time series aligned to the ten-second scrape interval."""
    return statsd.build_scrape_snapshots(_read_mapped_lines(spark, data_dir))


def gauge_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's time-weighted mean to show which pools and executors are saturated."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("statsd_lines", "metric_mappings")
    )
    return statsd.compute_gauge_averages(*tables)


def scheduler_heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes between a scheduler's heartbeats."""
    return statsd.find_heartbeat_gaps(read_input(spark, data_dir, "statsd_lines"))


def counter_increase_extrapolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute increase and rate of the failure counters at 30-second steps."""
    return ranges.compute_extrapolated_increase(
        read_input(spark, data_dir, "metric_samples")
    )


def scrape_target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each target was up, down or not scraped, and its longest outage."""
    return samples.compute_target_availability(
        read_input(spark, data_dir, "metric_samples")
    )


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 15-day retention to a date-partitioned store and report the result per series."""
    metric_samples = read_input(spark, data_dir, "metric_samples")
    store = samples.SampleStore(spark, scratch_folder(spark, "samples"))
    store.add(metric_samples)
    return store.maintain_and_report(get_max_timestamp(metric_samples, "scraped_at"))
