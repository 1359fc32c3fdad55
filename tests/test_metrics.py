import re
from collections import defaultdict

import pytest

from tests.support import (
    assert_near_rank,
    at,
    read_input_records,
    collect_records,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.metrics import queries
from tillwatch.metrics.exporting import SeriesExporter
from tillwatch.metrics.mapping import map_names, standard_mappings
from tillwatch.metrics.ranges import compute_extrapolated_increase
from tillwatch.metrics.samples import SampleStore, compute_target_availability
from tillwatch.metrics.statsd import compute_gauge_averages, parse_lines
from tillwatch.sources.inputs import read_input


def create_samples_df(spark, metric: str, readings: dict[float, float | None]):
    series = {
        "target_name": "t",
        "scrape_job": "airflow-statsd",
        "metric": metric,
        "dag_id": "",
    }
    rows = (
        series | {"scraped_at": at(seconds), "sample_value": value}
        for seconds, value in readings.items()
    )
    return create_input_df(spark, "metric_samples", rows)


def test_standard_mappings_match_sample_data(spark, sample_dir):
    expected_df = read_input(spark, sample_dir, "metric_mappings").drop("rule_order")
    assert collect_tuples(
        standard_mappings(spark).drop("rule_order")
    ) == collect_tuples(expected_df)


def test_join_based_mapping_matches_inline_mapping(spark, odd_dir):
    lines_df = parse_lines(read_input(spark, odd_dir, "statsd_lines"))
    rules_df = read_input(spark, odd_dir, "metric_mappings")
    inlined_df, joined_df = (
        map_names(lines_df, rules_df, max_inline_rules) for max_inline_rules in (100, 3)
    )
    assert collect_tuples(joined_df, *inlined_df.columns) == collect_tuples(inlined_df)


def test_unnamed_wildcard_adds_no_label_in_inline_or_join_mapping(spark):
    rule = {
        "rule_order": 1,
        "name_pattern": "a.*.*",
        "metric": "m",
        "label_names": ["x", None],
    }
    lines_df = parse_lines(
        create_input_df(spark, "statsd_lines", [{"raw_line": "a.b.c:1|c"}])
    )
    for max_inline_rules in (1, 0):
        mapped_df = map_names(
            lines_df,
            create_input_df(spark, "metric_mappings", [rule]),
            max_inline_rules,
        )
        assert values(mapped_df, "labels") == ["x=b"]


def test_gauge_value_is_carried_forward_until_last_exporter_line(spark):
    gauge_name = "airflow.executor.open_slots"
    lines_by_second = {
        0: f"{gauge_name}:8|g",
        10: f"{gauge_name}:0|g",
        40: "unmapped:1|c",
    }
    rows = (
        {
            "line_id": seconds,
            "exporter": "e",
            "received_at": at(seconds),
            "raw_line": line,
        }
        for seconds, line in lines_by_second.items()
    )
    averages_df = compute_gauge_averages(
        create_input_df(spark, "statsd_lines", rows), standard_mappings(spark)
    )
    assert collect_tuples(averages_df, *averages_df.columns[3:]) == [
        (40.0, 2.0, 8.0, 30.0)
    ]


def test_exporter_publishes_series_histograms_and_drop_counts_idempotently(
    spark, tmp_path
):
    raw_lines = [
        "airflow.dagrun.schedule_delay.daily:5000|ms",
        "airflow.dagrun.schedule_delay.daily:301000|ms",
        "airflow.executor.open_slots:7|g",
        "airflow.executor.open_slots:2|g",
        "airflow.dagrun.schedule_delay.a.b:1|ms",
        None,
    ]
    base_row = {"exporter": "e", "received_at": at()}
    rows = [
        base_row | {"line_id": i, "raw_line": line} for i, line in enumerate(raw_lines)
    ]
    exporter = SeriesExporter(spark, str(tmp_path))
    for _ in range(2):
        exporter.publish(
            create_input_df(spark, "statsd_lines", rows), standard_mappings(spark)
        )

    series = collect_tuples(exporter.series.read(), "labels", "metric_value")
    assert series == [("", 2), ("dag_id=daily", 306)]
    assert values(exporter.histograms.read(), "cumulative_count") == [
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
    ]
    assert collect_tuples(exporter.dropped.read(), "reason", "lines") == [
        ("malformed", 1),
        ("unmapped", 1),
    ]


def test_task_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    timer_pattern = re.compile(
        r"airflow\.dag\.([^.:|]+)\.([^.:|]+)\.duration:([0-9]+(?:\.[0-9]+)?)\|ms"
    )
    durations_by_task = defaultdict(list)
    for row in read_input_records(data_dir, "statsd_lines"):
        if match := timer_pattern.fullmatch(row["raw_line"] or ""):
            durations_by_task[match[1], match[2]].append(float(match[3]) / 1000)

    result = collect_records(queries.task_duration_quantiles_approx(spark, data_dir))
    assert len(result) == len(durations_by_task)
    for row in result:
        sorted_durations = sorted(durations_by_task[row["dag_id"], row["task_id"]])
        assert (row["observations"], row["max_seconds"]) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_seconds"], sorted_durations, percentile / 100
            )


@pytest.mark.parametrize(
    ("readings", "raw", "extrapolated"),
    [
        ({50: 10, 150: 11, 250: 12}, 2, 3),
        ({50: 10, 150: 1, 250: 2}, 2, 3),
        ({50: 0, 150: 1, 250: 2}, 2, 2.5),
        ({140: 10, 160: 12}, 2, 4),
    ],
    ids=["to both edges", "over a restart", "not below zero", "half a spacing"],
)
def test_counter_increase_is_extrapolated(spark, readings, raw, extrapolated):
    increase_df = compute_extrapolated_increase(
        create_samples_df(spark, "airflow_ti_failures", readings)
    )
    by_eval_time = {
        row[0]: row[1:]
        for row in collect_tuples(increase_df, "eval_time", "raw_increase", "increase")
    }
    assert by_eval_time[at(300)] == (raw, extrapolated)


def test_outage_includes_down_and_missing_scrapes(spark):
    samples_df = create_samples_df(
        spark, "up", {0: 1, 10: 0, 25: None, 40: 0, 41: 1, 50: 0}
    )
    assert collect_tuples(compute_target_availability(samples_df)) == [
        ("t", "airflow-statsd", 6, 2, 2, 2, 1 / 3, 30)
    ]


def test_sample_store_deduplicates_across_batches(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    store.add(create_samples_df(spark, "up", {0: 1, 10: None}))
    store.add(create_samples_df(spark, "up", {10: None, 86_400: 0}))
    assert values(store.table.read(), "scraped_at") == [at(0), at(10), at(86_400)]
    assert store.table.partitions() == ["2026-07-01", "2026-07-02"]
