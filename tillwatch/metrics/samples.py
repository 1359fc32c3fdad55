"""Date-partitioned storage for scraped samples, and scrape target availability."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from tillwatch.functions.columns import map_lookup
from tillwatch.functions.times import slot_floor, utc_date
from tillwatch.metrics.ranges import SERIES, filter_finite_samples
from tillwatch.operators.running import running
from tillwatch.sources import retention
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.scratch import materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values

RETENTION = timedelta(days=15)

# Per-job overrides of the default scrape interval, in seconds.
SCRAPE_INTERVALS = {"airflow-statsd": 10}
DEFAULT_SCRAPE_INTERVAL = 15

_SCRAPES_PER_BLOCK = 2048


class SampleStore:
    """A table of samples partitioned by scrape date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['metric_samples']}, scrape_date date"
        self.table = StoredTable(
            spark, path, schema, "scrape_date", sort_by=["scraped_at"]
        )

    def add(self, samples: DataFrame) -> None:
        """Insert new samples, deduplicating against only the affected date partitions."""
        df = with_scrape_date(samples.distinct())
        partition_dates = None
        if self.table.folders():
            df, stats = materialize_measured(
                df, days=collect_partition_values("scrape_date")
            )
            partition_dates = stats["days"]
        self.table.insert_absent(df, [*SERIES, "scraped_at"], partition_dates)

    def maintain(self, now: datetime, retention_period: timedelta = RETENTION) -> None:
        """Delete expired samples and compact the small files in each partition."""
        retention.maintain(self.table, "scraped_at", now - retention_period)

    def maintain_and_report(
        self, now: datetime, retention_period: timedelta = RETENTION
    ) -> DataFrame:
        """Run maintenance and count deleted and retained samples per series with a full scan."""
        report = retention.maintain_and_report(
            self.table, "scraped_at", now - retention_period, SERIES
        )
        return report.selectExpr(
            *SERIES,
            "before - kept AS samples_deleted",
            "kept AS samples_kept",
            "oldest_kept",
        )


def with_scrape_date(samples: DataFrame) -> DataFrame:
    """Add the ``scrape_date`` partition column."""
    return samples.withColumn("scrape_date", utc_date("scraped_at"))


def compute_target_availability(samples: DataFrame) -> DataFrame:
    """Count each target's up, down and missing scrape slots, and find its longest outage.

    Missing slots are inferred from the gaps between observed slots and are never materialized.
    """
    target_keys = ["target_name", "scrape_job"]
    interval = map_lookup("scrape_job", SCRAPE_INTERVALS, DEFAULT_SCRAPE_INTERVAL)
    slot, is_up = col("slot"), col("is_up")
    observed_slots = running(
        filter_finite_samples(samples, ["up"])
        .groupBy(*target_keys, slot_floor("scraped_at", interval).alias("slot"))
        .agg(bool_or(col("sample_value") != 0).alias("is_up")),
        target_keys,
        slot,
        _SCRAPES_PER_BLOCK,
        inclusive=False,
        last_up=(F.max, when(is_up, slot)),
        first_slot=(F.min, slot),
    )
    outage_start = coalesce(col("last_up") + 1, "first_slot", slot)
    outage_end = when(is_up, slot).otherwise(slot + 1)
    expected_count = F.max(slot) - F.min(slot) + 1
    return observed_slots.groupBy(*target_keys).agg(
        expected_count.alias("expected_slots"),
        count_if(is_up).alias("up_slots"),
        count_if(~is_up).alias("down_slots"),
        (expected_count - count("*")).alias("missing_slots"),
        (count_if(is_up) / expected_count).alias("availability"),
        (F.max(outage_end - outage_start) * interval).alias("longest_outage_seconds"),
    )
