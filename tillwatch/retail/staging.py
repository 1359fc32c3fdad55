"""The staging model: valid transactions with region names, time dimensions and value tiers.

The model is written in SQL because the catalog stores view definitions as text. The view, batch
jobs and streaming jobs all share the same expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from tillwatch.functions.columns import is_true
from tillwatch.functions.times import utc_date

# Sales region codes and their display names.
REGION_NAMES = {
    "HN": "Hà Nội",
    "HCM": "TP. Hồ Chí Minh",
    "DN": "Đà Nẵng",
    "CT": "Cần Thơ",
    "HP": "Hải Phòng",
    "BD": "Bình Dương",
}

# Earlier dates come from terminals whose clock was reset.
MIN_TRANSACTION_DATE = date(2024, 1, 1)

# Predicates a row must satisfy to be staged, keyed by rejection reason.
_VALIDATION_RULES = {
    "missing_id": "transaction_id IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_amount": "total_amount > 0",
}

# Derived from epoch seconds so the view doesn't depend on the reader's session time zone.
_UTC_DATE = "date_from_unix_date(CAST(floor(unix_seconds(event_time) / 86400) AS int))"
_UTC_HOUR = "CAST(pmod(floor(unix_seconds(event_time) / 3600), 24) AS int)"


@dataclass(frozen=True)
class StagingConfig:
    """Configuration for the staging model. There is no minimum date by default.

    Set ``keyed_source`` if the source enforces its primary key. This skips the null check on IDs,
    so marts and reports avoid scanning the table's largest column.
    """

    high_value_from: int = 500_000
    medium_value_from: int = 100_000
    min_date: date | None = None
    keyed_source: bool = False

    def condition(self) -> str:
        """Return the SQL filter for source rows. Every predicate can be pushed down to the scan."""
        rules = dict(_VALIDATION_RULES)
        if self.keyed_source:
            del rules["missing_id"]
        if self.min_date:
            rules["too_early"] = _on_or_after(self.min_date)
        return " AND ".join(rules.values())

    def is_rejected(self) -> Column:
        """Return a non-null boolean column that is true for source rows the model drops."""
        return ~is_true(expr(self.condition()))

    def columns(self) -> list[str]:
        """Return the model's columns as SQL expressions over the source."""
        region_cases = " ".join(
            f"WHEN '{code}' THEN '{name}'" for code, name in REGION_NAMES.items()
        )
        tier_cases = (
            f"WHEN total_amount >= {self.high_value_from} THEN 'high_value' "
            f"WHEN total_amount >= {self.medium_value_from} THEN 'medium_value'"
        )
        return [
            "transaction_id",
            "pos_id",
            "product_id",
            "product_name",
            "category AS product_category",
            "quantity",
            "unit_price",
            "total_amount",
            "region",
            f"CASE region {region_cases} ELSE 'Unknown' END AS region_name",
            "store_type",
            "event_time AS transaction_at",
            f"{_UTC_DATE} AS transaction_date",
            f"{_UTC_HOUR} AS transaction_hour",
            f"dayofweek({_UTC_DATE}) - 1 AS day_of_week",
            f"CASE {tier_cases} ELSE 'low_value' END AS transaction_tier",
        ]

    def view_text(self, source_table: str) -> str:
        """Return the SQL that defines the model as a view over a catalog table."""
        return f"SELECT {', '.join(self.columns())} FROM {source_table} WHERE {self.condition()}"


KEYED_SOURCE_CONFIG = StagingConfig(keyed_source=True)


def stage_transactions(
    source_df: DataFrame,
    staging: StagingConfig = StagingConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the staging model to source or feed rows, passing the columns in ``keep`` through."""
    return source_df.where(staging.condition()).selectExpr(*staging.columns(), *keep)


def rejected_rows(feed_df: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, with a flag for each rejection reason."""
    rejection_flags = {
        reason: ~is_true(expr(rule)) for reason, rule in _VALIDATION_RULES.items()
    }
    return (
        feed_df.where(StagingConfig().is_rejected())
        .select("feed_id", "transaction_id", "pos_id", "quantity", "total_amount")
        .withColumns(rejection_flags)
    )


def compute_min_date_effect(
    source_df: DataFrame, min_date: date = MIN_TRANSACTION_DATE
) -> DataFrame:
    """Compute the valid row count and revenue that ``min_date`` would keep and drop per terminal."""
    is_kept = expr(_on_or_after(min_date))
    amount = col("total_amount")
    return (
        source_df.where(KEYED_SOURCE_CONFIG.condition())
        .groupBy("pos_id")
        .agg(
            count_if(is_kept).alias("kept_rows"),
            F.sum(when(is_kept, amount).otherwise(0)).alias("kept_revenue"),
            count_if(~is_kept).alias("cut_rows"),
            F.sum(when(~is_kept, amount).otherwise(0)).alias("cut_revenue"),
            utc_date(F.min(when(is_kept, col("event_time")))).alias("first_kept_date"),
        )
    )


def _on_or_after(min_date: date) -> str:
    return f"event_time >= TIMESTAMP '{min_date.isoformat()} 00:00:00Z'"
