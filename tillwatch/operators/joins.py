"""Skew-tolerant joins and a multi-way union by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rank,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from tillwatch.sources.scratch import materialize, materialize_measured

MAX_BROADCAST_BYTES = 32 * 2**20
_SALTS = 4096
_RUN_BITS = 10

# A key outside the N most frequent cannot hold more than 1/N of the rows.
_MAX_HOT_VALUES = 1000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to a ``lookup`` that has few rows per key.

    The lookup is broadcast if its measured size is small and the session allows broadcasts.
    Otherwise each batch of consecutive ``rows`` gets a salt, and each lookup row is replicated only
    to the salts that occur for its key: a hot key spreads over thousands of tasks, while a rare one
    is not replicated at all. The salts are materialized so they stay stable across task retries.

    Nothing else is broadcast. Spark would estimate the materialized tables from their compressed
    file size, which can be a hundredth of the driver memory they need.
    """
    keys = list(keys)
    lookup, _, is_broadcast = materialize_lookup(lookup)
    if is_broadcast:
        return rows.join(lookup, keys, how)

    batch_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    salted = materialize(rows.withColumn("_salt", pmod(xxhash64(batch_id), _SALTS)))
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), keys)
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize a lookup and return it, its row count, and whether it has a broadcast hint."""
    row_bytes = octet_length(to_json(struct("*")))
    lookup, metrics = materialize_measured(
        lookup, count=count("*"), bytes=F.sum(row_bytes)
    )
    threshold = lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    can_broadcast = (
        metrics["bytes"] or 0
    ) <= MAX_BROADCAST_BYTES and not threshold.startswith("-")
    return (
        broadcast(lookup) if can_broadcast else lookup,
        metrics["count"],
        can_broadcast,
    )


def find_hot_keys(
    rows: DataFrame, column: str, row_count: int, rows_per_bucket: int
) -> dict:
    """Map each value of ``column`` that is too frequent for one task to its salt bucket count.

    Skips the scan if ``row_count`` shows the table is too small to have hot keys.
    """
    if row_count <= rows_per_bucket:
        return {}
    num_buckets = least(ceil(count(column) / rows_per_bucket), lit(_SALTS)).alias(
        "parts"
    )
    hot_keys = rows.groupBy(column).agg(num_buckets).where("parts > 1")
    return dict(hot_keys.orderBy(desc("parts")).take(_MAX_HOT_VALUES))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_parts: Mapping | None = None,
    right_parts: Mapping | None = None,
) -> DataFrame:
    """Join with the first key salted by each side's bucket counts from :func:`find_hot_keys`.

    Matching rows on the other side are replicated to every bucket, so a key that is hot on both
    sides spreads over a grid of tasks. ``right_parts`` is only valid for inner joins.
    """
    keys = list(keys)
    sides = [left, right]
    salt_cols = []
    for side, hot_keys in enumerate([left_parts, right_parts]):
        if hot_keys:
            bucket_map = map_from_arrays(
                lit(list(hot_keys)), lit(list(hot_keys.values()))
            )
            num_buckets = coalesce(try_element_at(bucket_map, keys[0]), lit(1))
            salt_col = f"_salt_{side}"
            row_hash = F.hash(*sides[side].columns)
            all_salts = sequence(lit(0), num_buckets - 1)
            sides[side] = sides[side].withColumn(salt_col, pmod(row_hash, num_buckets))
            sides[1 - side] = sides[1 - side].withColumn(salt_col, explode(all_salts))
            salt_cols.append(salt_col)
    return sides[0].join(sides[1], keys + salt_cols, how).drop(*salt_cols)


def distinct_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct ``rows`` whose keys are not in ``existing``, range-partitioned and sorted.

    Deduplication, anti join and ordering share one shuffle and sort. Ranges are balanced by row
    count, which spreads skew in any single key column. As in a join, null keys never match.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    existing = existing.select(*keys).dropna().withColumn("_is_new", lit(False))
    existing_first = Window.partitionBy(*keys).orderBy("_is_new", *value_cols)
    is_first_copy = row_number().over(existing_first) == rank().over(existing_first)
    return (
        union_all([rows.withColumn("_is_new", lit(True)), existing])
        .repartitionByRange(*keys)
        .withColumn("_is_new", first("_is_new").over(existing_first) & is_first_copy)
        .where("_is_new")
        .drop("_is_new")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
