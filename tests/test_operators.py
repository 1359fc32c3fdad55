"""Test block-wise operators against plain Python loops, using small blocks to cover boundary cases."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import at, sort_rows, get_physical_plan, collect_tuples
from tillwatch.operators import joins
from tillwatch.operators.covering import aggregate_covering
from tillwatch.operators.ranking import first_row, last_row, top_rows
from tillwatch.operators.running import running
from tillwatch.operators.sliding import sliding_totals
from tillwatch.operators.spans import (
    chain_spans,
    of_first,
    aggregate_per_position,
    union_spans,
)
from tillwatch.operators.sweep import sweep_groups
from tillwatch.sources.inputs import create_local_dataframe

_ROWS_SCHEMA = "key string, at bigint, value bigint"
_SPANS_SCHEMA = "key string, span_start bigint, span_end bigint"


def random_rows(count: int = 300) -> list[tuple]:
    rng = Random(count)
    keys = ["hot", "hot", "rare", "", None]
    return [(rng.choice(keys), rng.randint(-60, 60), value) for value in range(count)]


def random_spans() -> list[tuple]:
    return [
        (key, start * 3, start * 3 + 1 + value % 9)
        for key, start, value in random_rows(120)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("direction", [1, -1])
def test_running_totals(spark, inclusive, direction):
    rows = random_rows()
    expected = []
    for key, position, value in rows:
        upper_bound = direction * position + inclusive
        frame_values = [
            v for k, p, v in rows if k == key and direction * p < upper_bound
        ]
        aggregates = (
            (sum(frame_values), max(frame_values)) if frame_values else (None, None)
        )
        expected.append((key, position, value, *aggregates))

    aggregates = {"total": (F.sum, col("value")), "most": (F.max, col("value"))}
    position_col = direction * col("at")
    df = create_local_dataframe(spark, rows, _ROWS_SCHEMA)
    result_df = running(df, ["key"], position_col, 7, inclusive=inclusive, **aggregates)
    assert collect_tuples(result_df) == sort_rows(expected)


@pytest.mark.parametrize("block_size", [1, 16, 1000])
def test_union_spans_merges_overlapping_and_adjacent_spans(spark, block_size):
    spans = random_spans()
    covered = sort_rows(
        {(key, position) for key, start, end in spans for position in range(start, end)}
    )
    runs = groupby(enumerate(covered), lambda item: (item[1][0], item[1][1] - item[0]))
    run_positions = (
        (key, [position for _, (_, position) in run]) for (key, _), run in runs
    )
    expected = [(key, run[0], run[-1] + 1) for key, run in run_positions]

    assert (
        collect_tuples(
            union_spans(
                create_local_dataframe(spark, spans, _SPANS_SCHEMA), ["key"], block_size
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [1, 16, 1000])
def test_chained_span_supersedes_previous_span(spark, block_size):
    ends = {(key, start): start + value % 5 for key, start, value in random_rows()}
    spans = sort_rows((*key_and_start, end) for key_and_start, end in ends.items())
    periods = []
    for key, start, end in spans:
        if periods and periods[-1][0] == key and start <= periods[-1][2]:
            _, period_start, _, count, first_end = periods.pop()
            periods.append((key, period_start, end, count + 1, first_end))
        else:
            periods.append((key, start, end, 1, end))

    spans_df = create_local_dataframe(spark, spans, _SPANS_SCHEMA).selectExpr(
        "*", "1 AS n", "span_end AS first_end"
    )
    chained_df = chain_spans(spans_df, ["key"], block_size, n=F.sum, first_end=of_first)
    assert collect_tuples(chained_df) == [
        period for period in periods if period[2] > period[1]
    ]


def test_aggregates_per_covered_position(spark):
    spans = random_spans()
    span_counts = Counter(
        (key, position) for key, start, end in spans for position in range(start, end)
    )
    result_df = aggregate_per_position(
        create_local_dataframe(spark, spans, _SPANS_SCHEMA), ["key"], 8, F.count("*")
    )
    assert collect_tuples(result_df) == sort_rows(
        (*group_key, count) for group_key, count in span_counts.items()
    )


@pytest.mark.parametrize("keys", [100, 400])
def test_partition_size_stays_bounded_as_position_count_grows(spark, monkeypatch, keys):
    monkeypatch.setattr("tillwatch.operators.spans._POSITIONS_PER_TASK", 500)
    spans_df = spark.range(keys).selectExpr(
        "id AS key", "0L AS span_start", "32L AS span_end"
    )
    positions_df = aggregate_per_position(spans_df, ["key"], 8, F.count("*"))
    partition_sizes = Counter(collect_tuples(positions_df.select(spark_partition_id())))
    assert partition_sizes.total() == 32 * keys and max(partition_sizes.values()) < 750


def test_aggregates_spans_covering_each_point(spark):
    rng = Random(3)
    starts = [rng.randrange(-96, 96) for _ in range(40)]
    ends = [rng.randint(start + 1, start // 32 * 32 + 32) for start in starts]
    spans = list(zip(starts, ends, range(40)))
    expected = []
    for point in range(-100, 100):
        covering_values = [value for start, end, value in spans if start <= point < end]
        expected.append(
            (
                point,
                sum(covering_values) if covering_values else None,
                min(covering_values, default=None),
            )
        )

    result_df = aggregate_covering(
        create_local_dataframe(
            spark, spans, "span_start bigint, span_end bigint, value bigint"
        ),
        spark.range(-100, 100).toDF("point"),
        block_bits=5,
        total=(F.sum, col("value")),
        least=(F.min, col("value")),
    )
    assert collect_tuples(result_df) == expected


def test_sliding_window_excludes_start_and_includes_end(spark):
    boundary_rows = [("a", at(60)), ("a", at(60, microseconds=1))]
    df = create_local_dataframe(spark, boundary_rows, "key string, time timestamp")
    windows_df = sliding_totals(df, ["key"], "time", 120, 60, n=F.count("*"))
    assert collect_tuples(windows_df) == [
        (at(60), "a", 1),
        (at(120), "a", 2),
        (at(180), "a", 1),
    ]

    with pytest.raises(ValueError, match="positive"):
        sliding_totals(df, ["key"], "time", 90, 0, n=F.count("*"))


@pytest.mark.parametrize("shard_by", [None, "value"])
def test_top_rows(spark, shard_by):
    rows = sort_rows(random_rows())
    expected = [
        (*row, rank)
        for _, group in groupby(rows, lambda row: row[0])
        for rank, row in zip((1, 2, 3), group)
    ]
    top_df = top_rows(
        create_local_dataframe(spark, rows, _ROWS_SCHEMA),
        ["key"],
        ["at", "value"],
        3,
        shard_by,
    )
    assert collect_tuples(top_df) == expected


def test_first_and_last_row_preserve_nulls_and_column_order(spark):
    df = create_local_dataframe(
        spark, [(1, "a", None), (2, "a", "x")], "id int, key string, text string"
    )
    assert collect_tuples(first_row(df, ["key"], "id")) == [(1, "a", None)]
    assert collect_tuples(last_row(df, ["key"], "id")) == [(2, "a", "x")]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_join_salts_only_above_broadcast_threshold(
    spark, monkeypatch, how, is_small
):
    if not is_small:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    df = create_local_dataframe(spark, random_rows() * 2, _ROWS_SCHEMA).repartition(5)
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("", 2), ("unused", 3)], "key string, found int"
    )

    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert ("_salt" not in get_physical_plan(joined_df)) == is_small
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_avoids_broadcast_regardless_of_file_size(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    df = create_local_dataframe(spark, random_rows(), _ROWS_SCHEMA)
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("", 2)], "key string, found int"
    )

    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert joined_df.collect() and "Broadcast" not in get_physical_plan(joined_df)


def test_sweep_processes_each_group_in_order_across_arrow_batches(spark):
    def count_increasing_values(rows, start):
        count, previous = start, -1
        for (number,) in rows:
            count = count + (number > previous)
            previous = number
        yield (count,)

    df = spark.range(45_000).selectExpr(
        "nullif(id % 2, 0) AS key", "id * 7 % 45001 AS number"
    )
    result_df = sweep_groups(
        df, ["key"], ["number"], count_increasing_values, "count bigint", start=100
    )
    assert collect_tuples(result_df) == [(1, 22_600), (None, 22_600)]
