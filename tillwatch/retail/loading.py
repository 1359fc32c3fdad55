"""Load the raw transaction feed into the source table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
)

from tillwatch.functions.columns import (
    any_of,
    first_match,
    explode_records,
    make_struct,
)
from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import first_row
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable, collect_partition_values

# Maximum length, in characters, of each string column in the source table.
TEXT_LIMITS = {
    "transaction_id": 36,
    "pos_id": 10,
    "product_id": 10,
    "product_name": 100,
    "category": 30,
    "region": 5,
    "store_type": 20,
}
_AMOUNT_COLUMNS = ("quantity", "unit_price", "total_amount")

# Constraint name -> column name -> violation predicate, with constraints in evaluation order.
Constraints = Mapping[str, Mapping[str, Column]]


def type_constraints() -> Constraints:
    """Return the not-null, length and range constraints of the table schema."""
    too_long = {name: length(name) > limit for name, limit in TEXT_LIMITS.items()}
    return {
        "missing_value": {
            name: isnull(name)
            for name in (*TEXT_LIMITS, *_AMOUNT_COLUMNS, "event_time")
        },
        "too_large": too_long
        | {"quantity": ~col("quantity").between(-(2**15), 2**15 - 1)},
    }


def strict_constraints() -> Constraints:
    """Return the type constraints plus a check that amounts are positive."""
    return {
        **type_constraints(),
        "not_positive": {name: col(name) <= 0 for name in _AMOUNT_COLUMNS},
    }


def validate(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add each row's first ``violation`` and its ``bad_columns``; both are null for valid rows."""
    cases = []
    for constraint, predicates in constraints.items():
        bad_columns = concat_ws(
            ",", *(when(predicates[name], name) for name in sorted(predicates))
        )
        result = make_struct(violation=constraint, bad_columns=bad_columns)
        cases.append((any_of(predicates.values()), result))
    return df.withColumn("verdict", first_match(cases)).select(*df.columns, "verdict.*")


def build_constraint_report(df: DataFrame) -> DataFrame:
    """Count violations of each strict constraint per column in one pass."""
    counts = (
        make_struct(
            constraint_name=constraint, column_name=name, violations=count_if(predicate)
        )
        for constraint, predicates in strict_constraints().items()
        for name, predicate in predicates.items()
    )
    return df.select(explode_records(*counts), count("*").alias("row_count"))


class SourceTable:
    """The ``pos_transactions`` table, partitioned by event date, and its quarantine table.

    All loads are idempotent: they insert only new keys, and incoming rows never overwrite stored ones.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = StoredTable(
            spark,
            f"{base_dir}/pos_transactions",
            f"{SCHEMAS['pos_transactions']}, event_date date",
            partition_by="event_date",
        )
        self.quarantine = StoredTable(spark, f"{base_dir}/pos_feed_quarantine")
        self.table.create_if_absent()

    def read(self) -> DataFrame:
        """Read the stored transactions without the partition column."""
        return self.table.read().drop("event_date")

    def mirror(self, transactions_df: DataFrame) -> None:
        """Insert rows with new keys, without validation. Input keys must already be unique."""
        self.table.insert_absent(_with_event_date(transactions_df), ["transaction_id"])

    def bootstrap(self, feed_df: DataFrame) -> None:
        """Insert the first schema-valid message for each new ID and backfill zero totals.

        A zero total is replaced with quantity * price unless that overflows. Only partitions with
        such a row are rewritten, in the same write as the insert.
        """
        valid_df, _ = self._screen(feed_df, type_constraints())
        line_total = (col("quantity") * col("unit_price")).try_cast("decimal(15, 2)")
        needs_backfill = (col("total_amount") == 0) & (line_total != 0)
        dates = (
            self.table.read()
            .where(needs_backfill)
            .select(collect_partition_values("event_date"))
            .first()[0]
        )
        combined_df = (
            self._absent(valid_df).drop("feed_id").unionByName(self.table.read(dates))
        )
        backfilled_total = when(needs_backfill, line_total).otherwise(
            col("total_amount")
        )
        self.table.replace(
            combined_df.withColumn("total_amount", backfilled_total), dates
        )

    def load_strictly(self, feed_df: DataFrame) -> DataFrame:
        """Insert only rows that meet every constraint, and return the outcome of each message."""
        valid_df, rejected_df = self._screen(feed_df, strict_constraints())
        inserted_df = materialize(self._absent(valid_df))
        self.table.append(inserted_df)

        id_cols = ["feed_id", "transaction_id"]
        inserted_ids_df = inserted_df.selectExpr("transaction_id", "feed_id AS winner")
        outcome = (
            when(isnull("winner"), "already_present")
            .when(col("winner") == col("feed_id"), "inserted")
            .otherwise("repeated")
        )
        return (
            lookup_join(
                valid_df.select(*id_cols), inserted_ids_df, ["transaction_id"], "left"
            )
            .select(*id_cols, outcome.alias("outcome"), lit("").alias("bad_columns"))
            .unionByName(
                rejected_df.selectExpr(*id_cols, "violation AS outcome", "bad_columns")
            )
        )

    def _screen(
        self, feed_df: DataFrame, constraints: Constraints
    ) -> tuple[DataFrame, DataFrame]:
        """Split the feed into valid and rejected rows, and quarantine the rejected rows."""
        validated_df = validate(feed_df, constraints)
        rejected_df = validated_df.where("violation IS NOT NULL")
        self.quarantine.insert_absent(rejected_df, ["feed_id"])
        return (
            validated_df.where("violation IS NULL").select(*feed_df.columns),
            rejected_df,
        )

    def _absent(self, feed_df: DataFrame) -> DataFrame:
        """Return the first message for each ID not yet in the table, ready for insertion."""
        deduplicated_df = first_row(feed_df, ["transaction_id"], "feed_id")
        new_df = deduplicated_df.join(self.table.read(), "transaction_id", "anti")
        return _with_event_date(new_df.withColumnRenamed("received_at", "insert_time"))


def _with_event_date(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.withColumn("event_date", utc_date("event_time"))
