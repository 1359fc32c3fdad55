import re
from dataclasses import replace

import pytest

from tests import plain_router
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    read_input_records,
    get_physical_plan,
    collect_records,
    run_sql,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.alerts import expected_sql, queries
from tillwatch.alerts.episodes import (
    get_active_groups,
    alert_spans,
    episodes,
    inhibition,
    posts_to_spans,
)
from tillwatch.alerts.evaluation import evaluate_and_store_alerts, get_state_changes
from tillwatch.alerts.from_lines import alerts_from_lines
from tillwatch.alerts.notifying import Outbox
from tillwatch.alerts.rendering import render_message_bodies
from tillwatch.alerts.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_SETTINGS_TOML,
    parse_settings,
)
from tillwatch.alerts.silences import SilencedRouting, get_muted_periods
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.monitoring import MonitoringRun
from tillwatch.plans.queries import slo_monitoring_run
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable


def create_posts_df(spark, *posts: tuple):
    """Create posts for a single alert name from ``(seconds, severity, subject, status)`` tuples."""
    rows = (
        dict(
            zip(("severity", "subject", "post_status"), fields),
            post_id=post_id,
            alertname="Lag",
        )
        | {"received_at": at(seconds), "annotations": {"summary": f"about {fields[1]}"}}
        for post_id, (seconds, *fields) in enumerate(posts)
    )
    return create_input_df(spark, "alert_posts", rows)


def create_up_samples_df(spark, samples: dict[int, float]):
    series = {
        "target_name": "t",
        "scrape_job": "airflow-statsd",
        "metric": "up",
        "dag_id": "",
    }
    rows = (
        series | {"scraped_at": at(s), "sample_value": up} for s, up in samples.items()
    )
    return create_input_df(spark, "metric_samples", rows)


def create_statsd_lines_df(spark, *raw_lines: str):
    base_row = {"exporter": "e", "received_at": at(1)}
    rows = (
        base_row | {"line_id": n, "raw_line": line} for n, line in enumerate(raw_lines)
    )
    return create_input_df(spark, "statsd_lines", rows)


def expected_title(name: str, firing_count: int) -> str:
    return f"[FIRING:{firing_count}] {name}" if firing_count else f"[RESOLVED] {name}"


def expected_receiver(severity: str) -> str:
    return "slack-critical" if severity == "critical" else "slack-alerts"


def test_rule_fires_only_after_hold_duration_across_midnight(spark):
    short_outage = {-600: 0, -480: 1}
    sustained_outage = {-60: 0, 61: 1}
    changes_df = get_state_changes(
        create_up_samples_df(spark, short_outage | sustained_outage)
    )
    assert collect_tuples(changes_df, "changed_at", "new_state") == [
        (at(-600), "pending"),
        (at(-480), "inactive"),
        (at(-60), "pending"),
        (at(60), "firing"),
        (at(90), "inactive"),
    ]


def test_reevaluation_with_new_samples_updates_stored_alert(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for samples, resolved_at in [
        ({0: 0}, 330),
        ({0: 0}, 330),
        ({0: 0, 300: 0, 400: 1}, 420),
    ]:
        evaluate_and_store_alerts(table, create_up_samples_df(spark, samples))
        stored_alerts = collect_tuples(
            table.read(), "summary", "fired_at", "resolved_at"
        )
        assert stored_alerts == [
            ("The scheduler cannot be reached", at(120), at(resolved_at))
        ]


def test_late_samples_update_or_delete_alert_and_preserve_older_alerts(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for samples, expected_starts in [
        ({-9000: 0}, [-9000]),
        ({60: 0, 120: 0}, [-9000, 60]),
        ({0: 0, 60: 0, 120: 0}, [-9000, 0]),
        ({0: 0, 60: 0, 70: 1, 120: 0, 130: 1}, [-9000]),
    ]:
        evaluate_and_store_alerts(table, create_up_samples_df(spark, samples))
        assert values(table.read(), "active_at") == [
            at(seconds) for seconds in expected_starts
        ]


def test_timeline_matches_sql_and_describes_each_breach(spark, data_dir):
    timeline_df = queries.alert_state_timeline(spark, data_dir)
    assert_matches_sql(
        timeline_df.drop("description"), expected_sql.WARNING_TIMELINE, data_dir
    )
    for row in collect_records(timeline_df):
        assert (row["description"] is None) == (row["alert_state"] == "inactive")
        if row["description"]:
            number, percent_sign = re.search(
                r"(\d+\.\d)\b(%?)", row["description"]
            ).groups()
            expected = row["rule_value"] * (100 if percent_sign else 1)
            assert float(number) == pytest.approx(expected, abs=0.051)


def test_alerts_from_lines_fires_on_first_failure(spark):
    alerts_df = alerts_from_lines(
        create_statsd_lines_df(spark, "airflow.dagrun.duration.failed.daily:9|ms")
    )
    actual = collect_tuples(alerts_df, "alertname", "dag_id", "fired_at", "resolved_at")
    assert actual == [("AirflowDagFailed", "daily", at(30), at(330))]


def test_settings_override_thresholds_hold_durations_and_routes(spark, tmp_path):
    toml = DEFAULT_SETTINGS_TOML.replace(
        "limit = 300\nhold_seconds = 60", "limit = 5\nhold_seconds = 0"
    )
    toml = toml.replace(
        '"slack-alerts"\nwait_seconds = 60', '"pager"\nwait_seconds = 1'
    )
    monitoring = MonitoringRun(spark, str(tmp_path), parse_settings(toml))
    monitoring.run(
        create_statsd_lines_df(spark, "airflow.dagrun.duration.success.daily:6000|ms")
    )
    messages = collect_tuples(
        monitoring.outbox.messages(), "sent_at", "receiver", "firing_alerts"
    )
    assert messages == [(at(31), "pager", 1), (at(331), "pager", 0)]


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("hold_seconds = 60", "hold_seconds = 45"),
        ('comparison = "=="', 'comparison = "~"'),
        ('value = "failed_runs"', 'value = "failures"'),
        ('name = "PipelineSLOViolated"', 'name = "AirflowDagFailed"'),
        ('kind = "rise"', 'kind = "slope"'),
        ("wait_seconds = 10", "waiting = 10"),
        ("check_seconds = 300", "check_seconds = 0"),
    ],
)
def test_invalid_settings_are_rejected(right, wrong):
    with pytest.raises(ValueError):
        parse_settings(DEFAULT_SETTINGS_TOML.replace(right, wrong))


def test_episodes_merge_adjacent_spans_and_end_on_resolution_or_timeout(spark):
    seconds_and_status = [
        (0, "firing"),
        (300, "firing"),
        (601, "firing"),
        (700, "resolved"),
    ]
    posts_df = create_posts_df(
        spark, *((s, None, "a", status) for s, status in seconds_and_status)
    )
    assert collect_tuples(episodes(alert_spans(posts_df))) == [
        ("Lag", "", "a", at(0), at(600), "timeout", 2),
        ("Lag", "", "a", at(601), at(700), "resolved", 1),
    ]


def test_notifications_match_reference_router(spark, data_dir):
    messages = plain_router.route(read_input_records(data_dir, "alert_posts"))
    expected = []
    for name, severity, sent_at, firing in messages:
        color = "danger" if severity == "critical" else "warning" if firing else "good"
        message = expected_receiver(severity), expected_title(name, firing), color
        expected.append((name, severity, sent_at, *message))
    assert collect_tuples(queries.alert_notifications(spark, data_dir)) == expected


@pytest.mark.parametrize("count", [40, 150])
def test_routing_sparse_posts_matches_reference_router(
    spark, tmp_path, without_broadcasts, count
):
    posts = generate_edge_case_tables(seed=count)["alert_posts"][:count]
    outbox = Outbox(spark, str(tmp_path))
    outbox.route(alert_spans(create_input_df(spark, "alert_posts", posts)))
    messages = collect_tuples(
        outbox.messages(), "alertname", "severity", "sent_at", "firing_alerts"
    )
    assert messages == plain_router.route(posts)


def test_ongoing_critical_alert_repeats_and_inhibits_warning(spark, tmp_path):
    critical_posts = [
        (seconds, "critical", "a", "firing") for seconds in range(0, 3900, 300)
    ]
    posts_df = create_posts_df(spark, *critical_posts, (600, "warning", "b", "firing"))
    outbox = Outbox(spark, f"{tmp_path}/standard")
    outbox.route(alert_spans(posts_df))
    assert collect_tuples(outbox.messages(), "severity", "sent_at", "title") == [
        ("critical", at(10), "[FIRING:1] Lag"),
        ("critical", at(3610), "[FIRING:1] Lag"),
        ("critical", at(3910), "[RESOLVED] Lag"),
    ]

    uninhibited_outbox = Outbox(
        spark, f"{tmp_path}/other", replace(DEFAULT_SETTINGS.routing, inhibits={})
    )
    uninhibited_outbox.route(alert_spans(posts_df))
    assert values(uninhibited_outbox.messages(), "severity").count("warning") == 2


def test_large_group_is_fully_paginated_and_sent_once(spark, tmp_path):
    subjects = [f"s{i:03}" for i in range(400)]
    spans_df = alert_spans(
        create_posts_df(spark, *((0, "warning", name, "firing") for name in subjects))
    )
    outbox = Outbox(spark, str(tmp_path))
    outbox.route(spans_df)
    outbox.route(spans_df)

    assert values(outbox.messages(), "title") == ["[FIRING:400] Lag", "[RESOLVED] Lag"]
    for firing in (400, 0):
        pages = values(outbox.table.read().where(f"firing_alerts = {firing}"), "body")
        assert len(pages) == 8
        assert (
            sorted(re.findall(r"\*Alert:\* about (\w+)", "\n".join(pages))) == subjects
        )
        assert {"*Resolved:* 2026-07-01 00:05:00 UTC" in page for page in pages} == {
            not firing
        }


def test_delivery_delays_match_reference_router(spark, data_dir):
    messages = plain_router.route(read_input_records(data_dir, "alert_posts"))
    expected = []
    for episode in run_sql(expected_sql.EPISODES, data_dir).to_pylist():
        *group_key, subject, start, end = list(episode.values())[:5]
        send_times = [
            time
            for *key, time, _ in messages
            if key == group_key and start <= time < end
        ]
        delivery = (
            (send_times[0], (send_times[0] - start).total_seconds())
            if send_times
            else (None, None)
        )
        expected.append((*group_key, subject, start, *delivery))
    assert collect_tuples(queries.alert_delivery_delay(spark, data_dir)) == sorted(
        expected
    )


def test_monitoring_run_matches_sql_rules_and_reference_router(spark, data_dir):
    alerts = run_sql(expected_sql.ALERTS_FROM_LINES, data_dir).to_pylist()
    periods = [
        (name, severity, tuple(labels), fired_at, resolved_at)
        for name, severity, *labels, _, fired_at, resolved_at in map(
            dict.values, alerts
        )
    ]
    assert collect_tuples(slo_monitoring_run(spark, data_dir)) == [
        (
            name,
            severity,
            sent_at,
            expected_receiver(severity),
            firing,
            expected_title(name, firing),
        )
        for name, severity, sent_at, firing in plain_router.counted(
            plain_router.messages(periods)
        )
    ]


def test_monitoring_run_is_idempotent(spark, tmp_path):
    lines_df = create_statsd_lines_df(
        spark, "airflow.dagrun.duration.failed.daily:9|ms", "unknown:1|c", "no type"
    )
    for _ in range(2):
        monitoring = MonitoringRun(spark, str(tmp_path))
        monitoring.run(lines_df)

    dropped_counts = collect_tuples(monitoring.dropped.read(), "reason", "lines")
    assert dropped_counts == [("malformed", 1), ("unmapped", 1)]
    assert monitoring.alerts.read().count() == 1
    first_lines = [
        body.splitlines()[0] for body in values(monitoring.outbox.table.read(), "body")
    ]
    assert first_lines == ["*Alert:* A workflow run failed: e, daily"] * 2


def test_new_posts_replace_provisional_message(spark, tmp_path):
    posts = [
        (seconds, "critical", name, "firing")
        for seconds, name in zip([0, 200, 250], "aab")
    ]
    outbox = Outbox(spark, str(tmp_path))
    for batch in (posts[:1], posts):
        outbox.route(alert_spans(create_posts_df(spark, *batch)))
    messages = collect_tuples(outbox.messages(), "sent_at", "firing_alerts")
    assert messages == [(at(10), 1), (at(310), 2), (at(610), 0)]


def test_inhibition_groups_and_bodies_match_expected_values(spark):
    warnings = [
        (seconds, "warning", name, "firing") for seconds, name in [(0, "b"), (250, "a")]
    ]
    spans_df = alert_spans(
        create_posts_df(spark, *warnings, (100, "critical", "c", "firing"))
    )
    inhibited_df = inhibition(spans_df)
    assert collect_tuples(
        inhibited_df, "subject", "inhibited_seconds", "inhibition", "first_free_at"
    ) == [
        ("a", 150.0, "some", at(400)),
        ("b", 200.0, "some", at(0)),
    ]
    assert collect_tuples(
        get_active_groups(spans_df), "eval_time", "subjects", "receiver", "wait_seconds"
    ) == [
        (at(0), "b", "slack-alerts", 60),
        (at(300), "a", "slack-alerts", 60),
        (at(300), "c", "slack-critical", 10),
    ]
    body_prefix = (
        "*Alert:* about c\n*Severity:* `critical`\n*Project:* \n*Description:*\n\n"
        "*Started:* 2026-07-01 00:01:40 UTC\n"
    )
    assert collect_tuples(
        render_message_bodies(spans_df).where("subject = 'c'"), "status", "body"
    ) == [
        ("firing", f"{body_prefix}---"),
        ("resolved", f"{body_prefix}*Resolved:* 2026-07-01 00:06:40 UTC\n---"),
    ]


def test_message_members_match_reference_router(spark, data_dir):
    periods = plain_router.active_periods(read_input_records(data_dir, "alert_posts"))
    episode_rows = run_sql(expected_sql.EPISODES, data_dir).to_pylist()
    episode_rows = [tuple(row.values())[:5] for row in episode_rows]
    expected, previously_firing = [], set()
    for name, severity, sent_at, firing in plain_router.messages(periods):
        for subject in firing | previously_firing:
            alert_key = name, severity, subject
            start, end = max(
                row[3:]
                for row in episode_rows
                if row[:3] == alert_key and row[3] <= sent_at
            )
            status = (
                ("firing", start, None)
                if subject in firing
                else ("resolved", start, end)
            )
            expected.append((name, severity, sent_at, subject, *status))
        previously_firing = firing
    assert collect_tuples(
        queries.alert_message_members(spark, data_dir).drop("body")
    ) == sorted(expected)


def test_silenced_messages_match_reference_router(spark, data_dir):
    posts, silences = (
        read_input_records(data_dir, table) for table in ("alert_posts", "silences")
    )
    periods = plain_router.active_periods(posts)
    expected = []
    unmuted_periods = plain_router.unmuted_periods(posts, silences)
    messages = plain_router.messages(periods, unmuted_periods)
    for name, severity, sent_at, firing in plain_router.counted(messages):
        active = sum(
            row[:2] == (name, severity) and row[3] <= sent_at < row[4]
            for row in periods
        )
        message = (
            expected_receiver(severity),
            expected_title(name, firing),
            firing,
            active - firing,
        )
        expected.append((name, severity, sent_at, *message))
    assert (
        unmuted_periods != periods
        and collect_tuples(queries.alert_silences(spark, data_dir)) == expected
    )


def test_message_includes_resolved_alerts_and_excludes_muted_alerts(spark, tmp_path):
    posts = [(0, "critical", name, "firing") for name in "abc"]
    posts += [(200, "critical", name, "firing") for name in "ab"]
    matcher = {"label_name": "subject", "match_op": "=~", "label_value": "x|b+"}
    period = {"starts_at": at(100), "ends_at": at(days=9999)}
    silence = period | {"silence_id": 1, "matchers": [matcher]}
    malformed_silence = silence | {
        "silence_id": 2,
        "matchers": [matcher | {"label_value": "[a"}],
    }
    routing = SilencedRouting(spark, str(tmp_path))
    routing.run(
        create_posts_df(spark, *posts),
        create_input_df(spark, "silences", [silence, malformed_silence]),
    )

    assert collect_tuples(routing.quarantine.read(), "silence_id", "fault") == [
        (2, "malformed_expression")
    ]
    assert collect_tuples(routing.muted.read()) == [
        ("Lag", "critical", "b", 1, at(100), at(500))
    ]
    messages = collect_tuples(
        routing.outbox.table.read(), "sent_at", "firing_alerts", "muted_alerts", "body"
    )
    assert [
        (*fields, re.findall(r"about (\w)", body)) for *fields, body in messages
    ] == [
        (at(10), 3, 0, ["a", "b", "c"]),
        (at(310), 1, 1, ["a", "c"]),
        (at(610), 0, 0, ["a"]),
    ]


def test_silence_join_avoids_fan_out_on_skewed_subject(spark, monkeypatch):
    alerts = [{"alertname": f"Lag{i}", "subject": "busy"} for i in range(20)]
    base_post = {"received_at": at(), "severity": "critical", "post_status": "firing"}
    posts, silences, joined_dfs = [], [], []
    for i, labels in enumerate(alerts):
        matchers = [
            {"label_name": k, "match_op": "=", "label_value": v}
            for k, v in labels.items()
        ]
        period = {"starts_at": at(10), "ends_at": at(20)}
        posts.append(base_post | labels | {"post_id": i})
        silences.append(period | {"silence_id": i, "matchers": matchers})

    def spy_lookup_join(*args):
        joined_dfs.append(lookup_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr("tillwatch.alerts.silences.lookup_join", spy_lookup_join)
    spans_df = posts_to_spans(
        create_input_df(spark, "alert_posts", posts), DEFAULT_SETTINGS.routing
    )
    muted_df = get_muted_periods(spans_df, create_input_df(spark, "silences", silences))
    assert collect_tuples(muted_df, "silence_id", "alertname") == [
        (n, f"Lag{n}") for n in range(20)
    ]
    assert max(df.count() for df in joined_dfs) <= 2 * len(silences)


def get_shuffle_keys(df) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning(.*)", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def test_post_tie_breaking_and_silence_matchers_add_no_extra_shuffles(
    spark, monkeypatch
):
    posts_df = create_posts_df(spark, *[(0, "critical", "a", "firing")] * 2)
    matcher = {"label_name": "subject", "match_op": "=~", "label_value": "a|b"}
    silence = {
        "silence_id": 1,
        "matchers": [matcher],
        "starts_at": at(),
        "ends_at": at(20),
    }
    shuffles = get_shuffle_keys(alert_spans(posts_df))
    assert len(shuffles) == 2

    def spy_materialize(df, *args):
        shuffles.extend(get_shuffle_keys(df))
        return materialize(df, *args)

    for module in ("alerts.silences", "sources.scratch"):
        monkeypatch.setattr(f"tillwatch.{module}.materialize", spy_materialize)
    get_muted_periods(
        posts_to_spans(posts_df), create_input_df(spark, "silences", [silence])
    )
    assert not any(keys & {"span_start", "keys"} for keys in shuffles)
    assert sum("_block" in keys for keys in shuffles) == 2
    assert sum("matchers" in keys for keys in shuffles) == 2


def test_highest_post_id_breaks_timestamp_ties_with_duplicates_and_nulls(spark):
    base_post = {"alertname": "Lag", "subject": "a", "post_status": "firing"}
    posts = [
        base_post | {"post_id": 2, "received_at": at(3500)},
        base_post
        | {
            "post_id": 1,
            "received_at": at(3500),
            "project": "p",
            "post_status": "resolved",
        },
        base_post | {"post_id": 4, "received_at": at(3700), "project": "p"},
        base_post | {"post_id": 3, "received_at": at(3700)},
        base_post
        | {"post_id": None, "received_at": at(3700), "post_status": "resolved"},
        base_post | {"post_id": 6, "received_at": at(3800), "post_status": None},
        base_post | {"post_id": 5, "received_at": at(3800)},
        base_post | {"post_id": 7, "received_at": None},
        base_post | {"post_id": None, "received_at": at(9000)},
        base_post | {"post_id": 8, "received_at": at(), "subject": None},
    ]
    matchers = [
        {"label_name": "project", "match_op": "=", "label_value": ""},
        {"label_name": "alertname", "match_op": "=~", "label_value": "Lag|L.*"},
    ]
    silence = {
        "silence_id": 1,
        "matchers": matchers * 2,
        "starts_at": at(),
        "ends_at": at(days=1),
    }
    posts = create_input_df(spark, "alert_posts", posts * 2)
    silences_df = create_input_df(
        spark, "silences", [silence, silence, silence | {"silence_id": None}]
    )

    assert collect_tuples(episodes(alert_spans(posts))) == [
        ("Lag", "", "a", at(3500), at(3800), "resolved", 6),
        ("Lag", "", None, at(), at(300), "timeout", 2),
    ]
    assert collect_tuples(get_muted_periods(posts_to_spans(posts), silences_df)) == [
        ("Lag", "", "a", silence_id, at(3500), at(3700)) for silence_id in (1, None)
    ]
