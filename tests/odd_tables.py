"""Generate small random tables with nulls, duplicates, ties and window-boundary timestamps.

All data is synthetic, including the deliberately malformed JSON and metric lines.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from tests.support import at
from tillwatch.metrics.mapping import STANDARD_RULES, MappingRule

_WORKFLOWS = ["daily", "daily", "daily", "daily_2", "Daily"]
_FIELD_NAMES = ["id", "ID", "region", "net_revenue", "", None]
_DESCRIPTIONS = [
    "Revenue by REGION",
    "Bản TỔNG HỢP",
    "tong hop",
    " padded ",
    "  ",
    "",
    None,
]


class _RandomGenerator(Random):
    def pick(self, *choices):
        return self.choice(choices)

    def some(self, choices, max_size: int) -> list | None:
        """Sample up to ``max_size`` items with replacement, or occasionally return None."""
        return (
            None
            if self.random() < 0.1
            else self.choices(choices, k=self.randint(0, max_size))
        )

    def near(self, seconds: float) -> datetime:
        """Return ``at(seconds)``, sometimes jittered by a microsecond or a few seconds."""
        return at(seconds, microseconds=self.pick(0, 0, 0, 0, 1, -1, 3_500_000))

    def time(self, hours: int = 2, step: int = 30) -> datetime:
        """Return a timestamp near a ``step``-second boundary in a window centered on midnight."""
        return self.near(self.randrange(-hours * 1800, hours * 1800, step))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some duplicated and one repeated to create skew."""
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomGenerator(seed)
    return {
        "pos_transactions": [
            _generate_transaction(rng, f"t{number}") for number in range(300)
        ],
        "pos_feed": [
            _generate_feed_message(rng, feed_id)
            for feed_id in rng.sample(range(-50, 350), 400)
        ],
        "product_master": [
            {"product_id": "A", "product_name": ' a, "b"\r\nc ', "category": "dairy"},
            {
                "product_id": "",
                "product_name": "",
                "category": "juice",
                "list_price": Decimal(1),
            },
        ],
        "container_logs": rng.with_copies(
            [_generate_log_row(rng, log_id) for log_id in range(900)]
        ),
        "statsd_lines": [
            _generate_metric_line(rng, line_id)
            for line_id in rng.sample(range(900), 900)
        ],
        "metric_mappings": _mappings(),
        "metric_samples": rng.with_copies(_generate_samples(rng)),
        "alert_posts": [
            _generate_post(rng, post_id) for post_id in rng.sample(range(-99, 601), 700)
        ],
        "task_runs": _generate_attempts(rng),
        "model_nodes": [_generate_node(rng, number) for number in range(40)],
        "schema_scans": rng.with_copies(_generate_scans(rng)),
        "lineage_events": [
            _generate_event(rng, event_id) for event_id in rng.sample(range(160), 160)
        ],
        "silences": [_generate_silence(rng, silence_id) for silence_id in range(150)],
    }


def _generate_transaction(rng: _RandomGenerator, transaction_id: str) -> dict:
    price = Decimal(
        rng.pick("0", "-3", "0.01", "12500.50", "250000", "9999999999999.99")
    )
    totals = "0", "-1", "0.01", "99999.99", "100000", "499999.99", "500000", "333333.33"
    new_year = datetime(2024, 1, 1, tzinfo=UTC)
    outlier_time = rng.pick(
        new_year, new_year - timedelta(microseconds=1), at(days=-21000)
    )
    typical_time = rng.near(
        rng.pick(0, 1, 4, 5, 12, 26) * 86400 + rng.pick(0, 0, 7) * 3600
    )
    return {
        "transaction_id": transaction_id,
        "pos_id": rng.pick("POS_1", "POS_1", "POS_2", "pos_2", "", "P" * 10),
        "product_id": rng.pick("A", "A", "B", "b", ""),
        "product_name": rng.pick(
            ' a, "b"\r\nc ', "Sữa", "Su\u031b\u0303a", "\uff21", "🥛", ""
        ),
        "category": rng.pick("dairy", "dairy", "juice", "Juice", ""),
        "quantity": rng.pick(-1, 0, 1, 1, 2, 3, 7, 32767),
        "unit_price": price,
        "total_amount": Decimal(rng.choice(totals)),
        "region": rng.pick("HN", "HN", "HCM", "hn", "HN ", ""),
        "store_type": rng.pick("supermarket", "mini_mart", "kiosk"),
        "event_time": outlier_time if rng.random() < 0.06 else typical_time,
        "insert_time": rng.pick(None, *[typical_time] * 60, at(days=29), at(days=30)),
    }


def _generate_feed_message(rng: _RandomGenerator, feed_id: int) -> dict:
    transaction_id = rng.pick(
        "hot", "hot", f"t{rng.randrange(280, 380)}", f"new{feed_id}"
    )
    message = _generate_transaction(rng, transaction_id)
    for column in rng.sample(sorted(message), rng.pick(0, 0, 0, 1, 2)):
        is_string = isinstance(message[column], str)
        message[column] = rng.pick(None, "🥛" * 5, "x" * 101, "") if is_string else None
    if rng.random() < 0.05:
        message["quantity"] = rng.pick(32768, -32768, -32769, 2**31 - 1)
    return message | {"feed_id": feed_id, "received_at": rng.time(hours=72, step=21600)}


def _random_time_string(rng: _RandomGenerator, timestamp: datetime) -> str:
    local_iso = timestamp.astimezone(
        timezone(timedelta(hours=rng.pick(7, -3.5)))
    ).isoformat()
    return rng.pick(
        *[timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f999Z")] * 3,
        timestamp.isoformat(),
        local_iso,
    )


def _maybe_corrupt_json(rng: _RandomGenerator, payload: dict) -> str | None:
    """Serialize to JSON, occasionally dropping or mistyping a field or corrupting the output."""
    if rng.random() < 0.12:
        field = rng.choice(sorted(payload))
        mistyped = payload | {field: rng.pick(None, 7, ["x"], "2026-07-01 08:00:00")}
        payload = rng.pick(
            mistyped, {name: v for name, v in payload.items() if name != field}
        )
    compact = json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
    escaped = compact.replace("ERR", "\\u0045RR").replace("dag_id", "dag\\u005fid")
    text = rng.pick(compact, compact, escaped, json.dumps(payload, sort_keys=True))
    if rng.random() < 0.08:
        return rng.pick(
            None, "", "plain text", text[:-3], f"[{text}]", f"{text} x", "null"
        )
    return text


def _generate_log_row(rng: _RandomGenerator, log_id: int) -> dict:
    containers = (
        "/fmcg-kafka-connect",
        "/gov-airflow-scheduler",
        "/x-gov-loki",
        "gov-loki",
        "/other",
    )
    levels = (
        "ERROR",
        "ERROR",
        "error",
        "WARNING",
        "information",
        "DEBUG",
        "debug",
        "_FATAL",
        "",
    )
    messages = (
        "timeout",
        'refused "C:\\x"',
        "dag_id= dag_id=daily",
        "é CRITICAL\n\tat 12",
        "ıNFO",
    )
    message = rng.pick(*messages, f"dag_id={rng.choice(_WORKFLOWS)}.", "dag_id=daily")
    timestamp = rng.time()
    envelope = {
        "log": f"{rng.choice(levels)} {message}{rng.pick(chr(10), chr(10), '')}",
        "stream": rng.pick("stdout", "stderr"),
        "time": _random_time_string(
            rng, timestamp - rng.pick(*[timedelta()] * 30, timedelta(days=7))
        ),
    }
    received_at = timestamp + timedelta(microseconds=rng.pick(-1, 0, 0, 1))
    if log_id % 9 == 0:
        received_at = rng.time(hours=48, step=1800) - timedelta(days=14)
        envelope["time"] = _random_time_string(rng, received_at)
    replica = f"/gov-loki-{log_id % 13}"
    return {
        "log_id": log_id,
        "container_name": rng.pick(*containers, *["/fmcg-kafka"] * 3, replica, replica),
        "compose_project": rng.pick("stack", None),
        "received_at": received_at,
        "envelope": _maybe_corrupt_json(rng, envelope),
    }


def _mappings() -> list[dict]:
    overlapping_rule = MappingRule("*.ti.*", "any", label_names=["$1", "b"])
    rules = [rule._asdict() for rule in (*STANDARD_RULES, overlapping_rule)]
    return [
        rule | {"rule_order": 10 * order}
        for order, rule in reversed(list(enumerate(rules)))
    ]


def _generate_metric_line(rng: _RandomGenerator, line_id: int) -> dict:
    dag_id = rng.pick(*_WORKFLOWS, "", "a.b", "x y,=*")
    duration_ms = rng.pick(
        "0", "5000", "10000.5", "300000", "300000", "600000", "4000000"
    )
    outcome = rng.pick("success", "success", "failed")
    line = rng.pick(
        f"airflow.dagrun.duration.{outcome}.{dag_id}:{duration_ms}|ms",
        f"airflow.dag.{dag_id}.load.duration:{duration_ms}|{rng.pick('ms', 'ms', 'g')}",
        f"airflow.ti.{rng.pick('failures', 'successes', 'successes')}:{rng.pick(0, 1, 4)}|c",
        f"airflow.pool.{rng.pick('open', 'queued')}_slots.{dag_id}:{rng.pick(0, 3, '00.25')}|g",
        f"airflow.scheduler_heartbeat:1|{rng.pick('c', 'g')}",
        rng.pick(
            "airflow.ti.other:1|c", "Airflow.ti.failures:1|c", "airflow.ti.failures:2|g"
        ),
        rng.pick(
            None,
            "",
            ":1|c",
            "a:-1|c",
            "a:1.|c",
            "a:1|c\n",
            "a:١|c",
            "a:1|c|@0.5",
            "b:1|c",
        ),
    )
    exporter = rng.pick("main", "main", "main", "other", "", f"brief-{line_id % 7}")
    return {
        "line_id": line_id,
        "exporter": exporter,
        "received_at": rng.time(3),
        "raw_line": line,
    }


def _generate_samples(rng: _RandomGenerator) -> list[dict]:
    increments_by_series = {
        ("airflow_ti_failures", ""): (0, 0, 1),
        ("airflow_ti_successes", ""): (0, 1, 3),
        ("airflow_dagrun_duration_failed_count", "daily"): (*[0] * 12, 1),
        ("airflow_dagrun_duration_success_count", "daily"): (0, 1, 1),
        ("airflow_dagrun_duration_success_sum", "daily"): (0, 300, 330.5),
        ("up", ""): (*[0] * 9, 1),
    }
    targets = ("a", "airflow-statsd"), ("b", "airflow-statsd"), ("a", "prometheus")
    rows = []
    for target, job in targets:
        for (metric, dag_id), increments in increments_by_series.items():
            series = {
                "target_name": target,
                "scrape_job": job,
                "metric": metric,
                "dag_id": dag_id,
            }
            offset_seconds, counter = -3000, 0
            while offset_seconds < 4500:
                offset_seconds += rng.pick(
                    *[10] * 12, *[30] * 8, 20, 270, 300, rng.pick(330, 900)
                )
                counter = rng.choice(increments) + (
                    0 if rng.random() < 0.03 else counter
                )
                sample_value = counter % 2 if metric == "up" else counter
                sample_value = rng.pick(
                    *[sample_value] * 40, None, float("nan"), float("-inf")
                )
                rows.append(
                    series
                    | {
                        "scraped_at": rng.near(offset_seconds),
                        "sample_value": sample_value,
                    }
                )
    return rows


def _generate_post(rng: _RandomGenerator, post_id: int) -> dict:
    texts = ["Look", "two\nlines", " ", "", None]
    annotations = {
        name: rng.choice(texts) for name in ("summary", "description", "runbook")
    }
    return {
        "post_id": post_id,
        "received_at": rng.time(hours=rng.pick(1, 4), step=rng.pick(10, 300)),
        "alertname": rng.pick("AirflowDagFailed", "AirflowDagFailed", "Lag"),
        "severity": rng.pick(*["critical", "warning"] * 3, "Critical", "", None),
        "subject": rng.choice(_WORKFLOWS),
        "project": rng.choice(texts),
        "post_status": rng.pick("firing", "firing", "firing", "resolved", "Firing"),
        "annotations": rng.pick(
            annotations, annotations | {"dashboard": "board"}, None
        ),
    }


def _generate_attempts(rng: _RandomGenerator) -> list[dict]:
    states = (
        *["success"] * 6,
        "failed",
        "failed",
        "failed",
        "upstream_failed",
        "running",
        None,
    )
    rows = []
    for number in range(70):
        run = {"dag_id": rng.choice(_WORKFLOWS), "run_id": f"run{number}"}
        scheduled_seconds = rng.pick(6, 0, -18, -200, -230) * 3600
        for task_id in ("load", "test")[: rng.randint(1, 2)]:
            for try_number in rng.pick([0], [1], [1], [1, 2], [1, 2, 3], [4]):
                started_at = rng.time()
                ended_at = started_at + timedelta(
                    seconds=rng.pick(-90, -60, 0, 30, 30.5, 300)
                )
                attempt = {
                    "attempt_id": len(rows),
                    "scheduled_at": rng.near(scheduled_seconds),
                    "task_id": task_id,
                    "try_number": try_number,
                    "task_state": rng.choice(states),
                    "started_at": rng.pick(*[started_at] * 9, None),
                    "ended_at": rng.pick(*[ended_at] * 9, None),
                }
                rows.append(run | attempt)
    return rows


def _table_name(number: int) -> str:
    return f"db{number % 3}.shop.t{number // 2}"


def _generate_node(rng: _RandomGenerator, number: int) -> dict:
    upstream_tables = [
        _table_name(index) for index in range(max(0, number - 4), number)
    ]
    edge_case_deps = [
        None,
        "db9.gone.t",
        _table_name(number + rng.pick(0, 2)) if number > 25 else None,
    ]
    field_docs = [
        {
            "field_name": rng.choice(_FIELD_NAMES),
            "description": rng.choice(_DESCRIPTIONS),
            "tests": rng.some(["not_null", "unique", None], 3),
        }
        for _ in range(4)
    ]
    return {
        "table_fqn": _table_name(number),
        "node_kind": rng.pick("model", "model", "model", "source"),
        "built_as": rng.pick("view", "table", None),
        "tags": rng.some(["staging", "mart", "Mart", "daily", None], 4),
        "depends_on": rng.some(upstream_tables * 3 + edge_case_deps, 4),
        "description": rng.choice(_DESCRIPTIONS),
        "field_docs": rng.some([*field_docs, None], 5),
    }


def _generate_scans(rng: _RandomGenerator) -> list[dict]:
    rows = []
    for table_fqn in [*map(_table_name, range(34)), "undotted", "db0.undotted"]:
        fields = None
        for week in sorted(rng.sample(range(4), rng.randint(2, 4))):
            if not fields or rng.random() < 0.5:
                fields = rng.some([*(_generate_field(rng) for _ in range(5)), None], 6)
            scan = {
                "table_fqn": table_fqn,
                "service_name": rng.pick(*[table_fqn[:3]] * 9, "moved"),
                "engine_name": "postgres",
                "scanned_at": at(weeks=week),
                "table_kind": rng.pick("table", "view", None),
                "description": rng.choice(_DESCRIPTIONS),
            }
            rows.append(scan | {"table_fields": fields})
    return rows


def _generate_field(rng: _RandomGenerator) -> dict:
    referenced_column = f"{_table_name(rng.pick(0, 0, rng.randrange(40)))}.{rng.pick('id', 'region', '')}"
    return {
        "field_name": rng.choice(_FIELD_NAMES),
        "data_type": rng.pick("bigint", "bigint", "BIGINT", "", None),
        "description": rng.choice(_DESCRIPTIONS),
        "refers_to": rng.pick(
            None, None, referenced_column, referenced_column, "undotted", "undotted.id"
        ),
    }


def _generate_event(rng: _RandomGenerator, event_id: int) -> dict:
    def make_dataset(number: int) -> dict:
        namespace, _, name = _table_name(number).partition(".")
        return {"namespace": namespace, "name": name}

    number = rng.randrange(60)
    related_indices = range(number // 12 * 12, number + 1)
    invalid_dataset = rng.pick(
        None, "text", {"namespace": "db0"}, {"namespace": 1, "name": "shop.t0"}
    )
    payload = {
        "eventType": rng.pick(
            *["COMPLETE"] * 7, "START", "START", "FAIL", "ABORT", "complete"
        ),
        "eventTime": _random_time_string(rng, rng.time(hours=96, step=43200)),
        "run": {"runId": f"run{number}-{rng.pick(1, 1, 2)}"},
        "job": {"name": f"job{rng.pick(number, number, 0)}"},
        "inputs": rng.some(
            [*map(make_dataset, related_indices[-3:]), invalid_dataset], 3
        ),
        "outputs": [
            make_dataset(number),
            make_dataset(rng.pick(*[number] * 5, rng.choice(related_indices))),
        ],
    }
    return {
        "event_id": event_id,
        "received_at": rng.time(48),
        "payload": _maybe_corrupt_json(rng, payload),
    }


def _generate_silence(rng: _RandomGenerator, silence_id: int) -> dict:
    def generate_matcher() -> dict | None:
        label = rng.pick(
            "alertname", "severity", "subject", "subject", "project", "team"
        )
        value = _generate_post(rng, 0).get(label) or ""
        pattern = rng.pick("{}", "{:.2}.*", "x|{}", "{}x?", "(y|{})", ".+").format(
            value
        )
        operator, operand = rng.pick(
            ("=", value), ("!=", value), ("=~", pattern), ("!~", pattern)
        )
        valid_matcher = {
            "label_name": label,
            "match_op": operator,
            "label_value": operand,
        }
        invalid_overrides = (
            {"match_op": "=="},
            {"label_value": None},
            {"match_op": "!~", "label_value": "["},
        )
        return rng.pick(
            None,
            *(valid_matcher | override for override in invalid_overrides),
            *[valid_matcher] * 40,
        )

    start = rng.time()
    return {
        "silence_id": silence_id,
        "matchers": rng.some([generate_matcher() for _ in range(9)], 4),
        "starts_at": rng.pick(None, *[start] * 20),
        "ends_at": start + timedelta(seconds=rng.pick(-30, 0, 30, 300, 300, 600, 1200)),
    }
