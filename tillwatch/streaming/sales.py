"""Streaming jobs that stage the transaction feed and aggregate hourly sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, when

from tillwatch.functions.times import HOUR, slot_floor, slot_time, utc_date
from tillwatch.operators.joins import union_all
from tillwatch.retail.staging import stage_transactions
from tillwatch.sources.revising import MergeOnReadTable
from tillwatch.sources.scratch import materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values
from tillwatch.streaming.jobs import StatefulJob, is_batch_applied

_HOURLY_KEYS = ["sales_date", "hour_start", "region", "product_category"]
_HOURLY_SCHEMA = (
    "hour_start timestamp, region string, product_category string, transactions bigint, "
    "units_sold bigint, revenue decimal(25,2), sales_date date"
)


class FeedStaging(StatefulJob):
    """Deduplicates transactions, keeping the valid message with the lowest ``feed_id``.

    Messages can be redelivered after any delay, so the state never expires. It holds no payload,
    only the lowest ``feed_id``, a count and the first arrival date per transaction ID. New IDs are
    appended without scanning the table. Duplicate IDs are looked up from their first arrival date
    onward, and only partitions that contain a superseded row are rewritten.
    """

    input_table = "pos_feed"

    def __init__(self, spark: SparkSession, folder: str, *derived_tables: StoredTable):
        self.staged = StoredTable(
            spark, f"{folder}/staged", partition_by="received_date"
        )
        super().__init__(spark, folder, [self.staged, *derived_tables])

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Union the batch's messages with one row per transaction giving its lowest ``feed_id``."""
        with_date = stream.withColumn("received_date", utc_date("received_at"))
        messages = stage_transactions(with_date, keep=["feed_id", "received_date"])
        dedup_state = messages.groupBy("transaction_id").agg(
            F.min("feed_id").alias("best_id"),
            when(count("*") > 1, F.min("received_date")).alias("repeated_since"),
        )
        return union_all([messages, dedup_state])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.staged, batch_id):
            return
        upserts, days = self._not_yet_stored(batch)
        existing = self.staged.read(days) if days else upserts.limit(0)
        self.derive(upserts, existing.join(upserts, "transaction_id", "semi"), batch_id)
        unchanged = existing.join(upserts, "transaction_id", "anti")
        self.staged.replace(upserts.unionByName(unchanged), days, batch=batch_id)

    def derive(self, upserts: DataFrame, superseded: DataFrame, batch_id: int) -> None:
        """Update derived tables before the staging commit, so a retry gets the same changes."""

    def read(self) -> DataFrame:
        staged = self.staged.read()
        id_cols = ["transaction_id", "feed_id"]
        return staged.select(*id_cols, *staged.drop(*id_cols, "received_date").columns)

    def _not_yet_stored(self, batch: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the deduplicated messages to upsert and the partitions of rows they supersede."""
        min_feed_ids = batch.selectExpr("best_id AS feed_id")
        messages = batch.drop("best_id", "repeated_since")
        deduplicated = messages.join(min_feed_ids, "feed_id", "semi").dropDuplicates(
            ["feed_id"]
        )
        if days := self.staged.partitions():
            start_date = batch.select(F.min("repeated_since")).first()[0]
            days = [day for day in days if start_date and day >= start_date.isoformat()]
        if not days:
            return deduplicated, []
        existing = (
            self.staged.read(days)
            .join(batch.where("repeated_since IS NOT NULL"), "transaction_id", "semi")
            .selectExpr(
                "transaction_id", "feed_id AS stored_id", "received_date AS stored_on"
            )
        )
        joined = deduplicated.join(existing, "transaction_id", "left")
        upserts, stats = materialize_measured(
            joined.where(~equal_null("stored_id", "feed_id")),
            days=collect_partition_values("stored_on"),
        )
        return upserts.drop("stored_id", "stored_on"), stats["days"]


class HourlySales(FeedStaging):
    """Maintains sales per hour, region and category by applying deltas from the staging table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.hourly = MergeOnReadTable(
            spark,
            f"{folder}/hourly",
            lambda deltas: _sum_sales(deltas).where("transactions > 0"),
            schema=_HOURLY_SCHEMA,
            partition_by="sales_date",
        )
        super().__init__(spark, folder, self.hourly)

    def derive(self, upserts: DataFrame, superseded: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self.hourly, batch_id):
            deltas = _to_sales_deltas(upserts, 1).unionByName(
                _to_sales_deltas(superseded, -1)
            )
            self.hourly.append(_sum_sales(deltas), batch=batch_id)

    def read(self) -> DataFrame:
        return self.hourly.read().drop("sales_date")


def _to_sales_deltas(staged: DataFrame, sign: int) -> DataFrame:
    return staged.where("transaction_at IS NOT NULL").select(
        col("transaction_date").alias("sales_date"),
        slot_time(slot_floor("transaction_at", HOUR), HOUR).alias("hour_start"),
        "region",
        "product_category",
        lit(sign).alias("transactions"),
        (col("quantity") * sign).alias("units_sold"),
        (col("total_amount") * sign).alias("revenue"),
    )


def _sum_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_HOURLY_KEYS).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast("decimal(25, 2)").alias("revenue"),
    )
