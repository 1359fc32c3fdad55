from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, sha1

from tests.support import at, get_physical_plan, collect_records, collect_tuples, values
from tillwatch.functions import times
from tillwatch.functions.arithmetic import ceil_div, floor_div, rounded_ratio
from tillwatch.functions.columns import (
    map_lookup,
    sql_string_literal,
    with_columns_computed_once,
)
from tillwatch.functions.strict_json import may_contain
from tillwatch.sources.inputs import create_local_dataframe


def test_floor_and_ceil_div_handle_positive_and_negative_values(spark):
    numbers = [-(2**62), -11, -10, -1, 0, 1, 10, 11, 2**62 + 1]
    df = create_local_dataframe(spark, zip(numbers), "n bigint")
    result_df = df.select(
        "n", floor_div("n", 10).alias("down"), ceil_div("n", 10).alias("up")
    )
    assert collect_tuples(result_df) == [(n, n // 10, -(-n // 10)) for n in numbers]


def test_rounded_ratio_avoids_double_rounding(spark):
    rng, cent = Random(1), Decimal("0.01")
    pairs = [(rng.randrange(10**14) * cent, rng.randrange(1, 10**6)) for _ in range(50)]
    just_below_half_cent = (Decimal("49999.99"), 10**7)
    exact_half_cent = (Decimal("0.05"), 10)
    pairs += [just_below_half_cent, exact_half_cent, (Decimal(10**22), 10**10)]
    df = create_local_dataframe(
        spark, [*pairs, (Decimal(1), 0)], "top decimal(25,2), bottom bigint"
    )

    with localcontext(prec=60):
        expected = [(num / denom).quantize(cent, ROUND_HALF_UP) for num, denom in pairs]
    ratios_df = df.select(rounded_ratio("top", "bottom", 15).alias("ratio"))
    assert values(ratios_df, "ratio") == [*sorted(expected), None]


def test_utc_date_and_format_utc_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        at(microseconds=-1),
        at(),
    ]
    df = create_local_dataframe(spark, zip(timestamps), "time timestamp").select(
        times.utc_date("time").alias("day"), times.format_utc("time").alias("text")
    )
    assert collect_tuples(df) == [
        (t.date(), t.strftime("%Y-%m-%d %H:%M:%S UTC")) for t in timestamps
    ]


def test_slot_floor_and_ceil_preserve_aligned_timestamps(spark):
    timestamps = [at(30, microseconds=offset) for offset in (-1, 0, 1)]
    df = create_local_dataframe(spark, zip(timestamps), "time timestamp").select(
        times.slot_time(times.slot_floor("time", 30), 30).alias("before"),
        times.slot_time(times.slot_ceil("time", 30), 30).alias("after"),
    )
    assert collect_tuples(df) == [(at(0), at(30)), (at(30), at(30)), (at(30), at(60))]


def test_weeks_start_on_monday(spark):
    days_df = create_local_dataframe(
        spark, [(date(2026, 7, 5),), (date(2026, 7, 6),)], "day date"
    )
    week_starts_df = days_df.select(times.week_start("day").alias("monday"))
    assert values(week_starts_df, "monday") == [date(2026, 6, 29), date(2026, 7, 6)]


def test_parse_rfc3339_accepts_only_valid_timestamps(spark):
    expected = {
        "2026-07-01T00:00:00.123456789Z": at(microseconds=123_456),
        "2026-07-01t07:00:01+07:00": at(1),
        "2026-06-30T20:30:00.5-03:30": at(0.5),
        "2026-07-01T00:00:00": None,
        "2026-07-01 00:00:00Z": None,
        "2026-02-30T00:00:00Z": None,
        "2026-07-01T00:00:00Z\n": None,
        "2026-07-01": None,
    }
    df = create_local_dataframe(spark, zip(expected), "text string")
    assert (
        dict(collect_tuples(df.withColumn("time", times.parse_rfc3339(col("text")))))
        == expected
    )


def test_map_lookup_returns_default_for_null_and_missing_keys(spark):
    df = create_local_dataframe(spark, [("a",), ("z",), (None,)], "key string")
    result_df = df.select(
        "key", map_lookup("key", {"a": 1}, 0).alias("x"), map_lookup("key", {}, 7)
    )
    assert collect_tuples(result_df) == [("a", 1, 7), ("z", 0, 7), (None, 0, 7)]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${env:HOME}", "two\nlines", "%_"]
)
def test_sql_string_literal_round_trips(spark, text):
    assert collect_records(spark.sql(f"SELECT {sql_string_literal(text)} AS text")) == [
        {"text": text}
    ]


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_columns_computed_once(
        spark.range(9), digest=sha1(col("id").cast("string"))
    )
    assert (
        get_physical_plan(df.where("digest > '1' AND digest < 'f'")).count("sha1(") == 1
    )


def test_json_prefilter_keeps_escaped_matches(spark):
    json_strings = ['"ERROR"', r'"\u0045RROR"', r'"a\/b"']
    df = create_local_dataframe(spark, zip(json_strings), "json string")
    assert values(df.where(may_contain("json", "ERROR")), "json") == json_strings[:2]
    assert values(df.where(may_contain("json", "a/b")), "json") == json_strings
