import json
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    at,
    get_physical_plan,
    collect_records,
    run_sql,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.logs import expected_sql, queries
from tillwatch.logs.collecting import get_storable_lines
from tillwatch.logs.dashboard import refresh_dashboard
from tillwatch.logs.envelopes import parse_envelope
from tillwatch.logs.levels import predict_levels
from tillwatch.logs.messages import WILDCARD, find_frequent_errors, mine_templates
from tillwatch.logs.search import search
from tillwatch.logs.store import LogStore
from tillwatch.sources.inputs import create_local_dataframe
from tillwatch.sources.tables import StoredTable


def make_raw_log_row(log_id: int, text: str, seconds: float = 0, **overrides) -> dict:
    timestamp = at(seconds)
    envelope = json.dumps({"log": text, "time": timestamp.isoformat()})
    row = {"log_id": log_id, "container_name": "/fmcg-kafka", "received_at": timestamp}
    return row | {"envelope": envelope} | overrides


def collect_parsed_envelopes(spark, envelopes) -> dict[str, tuple]:
    parsed_df = parse_envelope(
        create_local_dataframe(spark, zip(envelopes), "envelope string"),
        col("envelope"),
    )
    return {
        row[0]: row[1:]
        for row in collect_tuples(parsed_df, "envelope", "line", "stream", "log_time")
    }


@pytest.fixture
def store(spark, tmp_path) -> LogStore:
    return LogStore(spark, f"{tmp_path}/store")


def test_envelope_parsing_matches_json_parser(spark):
    rng, expected = Random(5), {}
    fragments = [*"ab é🥛/:,{}", "\\n", '"', "\\", "\n", "\t", "\u2028", '","time":"']
    for i in range(400):
        line = "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        line += rng.choice(["\n", "\n", ""])
        stream = rng.choice(["stdout", "", "a b"])
        timestamp = at(i, microseconds=i)
        payload = {"log": line, "stream": stream, "time": timestamp.isoformat()}
        envelope = json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
        expected[envelope] = line, stream, timestamp
    assert collect_parsed_envelopes(spark, expected) == expected


def test_envelope_parsing_requires_valid_json_object_with_string_log(spark):
    # Synthetic envelopes, intentionally malformed.
    valid = '{"log":"x\\n","stream":"stdout","time":"2026-07-01T00:00:00Z"}'
    malformed = [
        valid.replace('"', "'"),
        valid.replace("}", ",}"),
        valid.replace("x", "raw\ttab"),
        valid.replace('"x\\n"', "7"),
        valid.replace('"x\\n"', '{"a":1}'),
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        valid[:-1],
    ]
    lines = {
        text: line
        for text, (line, *_) in collect_parsed_envelopes(
            spark, [f" {valid}\n", *malformed]
        ).items()
    }
    assert lines == {f" {valid}\n": "x\n"} | dict.fromkeys(malformed)


def test_ingest_counts_all_outcomes_and_deduplicates(spark, store):
    week_seconds = 168 * 3600
    rows = [
        make_raw_log_row(1, "information\n"),
        make_raw_log_row(1, "information\n"),
        make_raw_log_row(2, "debug stays", -week_seconds, received_at=at()),
        make_raw_log_row(3, "too old", -week_seconds - 1, received_at=at()),
        make_raw_log_row(4, "DEBUG ERROR"),
        make_raw_log_row(5, "", envelope="not JSON"),
        make_raw_log_row(6, "", envelope="not JSON", container_name="/other"),
    ]
    for batch in (rows, rows):
        store.ingest(create_input_df(spark, "container_logs", batch))
    assert dict(collect_tuples(store.outcomes.read(), "outcome", "lines")) == {
        "stored": 2,
        "too_old": 1,
        "debug_log_filtered": 1,
        "unreadable": 1,
        "not_listed": 1,
    }
    assert store.outcomes.read().count() == 5

    store.ingest(
        create_input_df(
            spark, "container_logs", [*rows, make_raw_log_row(7, "WARNING")]
        )
    )
    assert collect_tuples(store.lines.read(), "log_id", "level") == [
        (1, "info"),
        (2, "debug"),
        (7, "WARN"),
    ]
    assert store.lines.partitions() == ["2026-06-24", "2026-07-01"]
    assert collect_tuples(store.quarantine.read(), "log_id", "envelope") == [
        (5, "not JSON")
    ]
    outcome_counts = dict(
        collect_tuples(store.outcomes.read().groupBy("outcome").sum("lines"))
    )
    assert (outcome_counts["stored"], sum(outcome_counts.values())) == (3, 7)


def test_latest_lines_limit_is_applied_before_shuffle(spark, sample_dir):
    for query in (queries.panel_error_stream, queries.panel_container_tails):
        plan_nodes = re.findall(
            r"^\(\d+\) (\w+)", get_physical_plan(query(spark, sample_dir)), re.MULTILINE
        )
        assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_ingest_shuffles_lines_once(spark, store, monkeypatch):
    plans = []
    monkeypatch.setattr(
        store.lines, "append", lambda df, arranged: plans.append(get_physical_plan(df))
    )
    store.ingest(
        create_input_df(spark, "container_logs", [make_raw_log_row(1, "kept")])
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plans[0], re.MULTILINE)) == 1


def test_maintenance_compacts_files_without_changing_data(spark, store):
    for log_id in (1, 2):
        store.ingest(
            create_input_df(
                spark, "container_logs", [make_raw_log_row(log_id, "kept", log_id)]
            )
        )
    rows_before = collect_tuples(store.lines.read())
    assert values(store.maintain(now=at(days=1)), "lines_deleted") == [0]
    assert (collect_tuples(store.lines.read()), len(store.lines.folders())) == (
        rows_before,
        1,
    )


def test_search_prunes_partitions_outside_time_range(spark, store):
    rows = [
        make_raw_log_row(1, "timeout", 0),
        make_raw_log_row(2, "timeout", 60),
        make_raw_log_row(3, "Timeout", 60),
        make_raw_log_row(4, "timeout", 60, container_name="/fmcg-kafka-connect"),
    ]
    store.ingest(create_input_df(spark, "container_logs", rows))
    lines_df = store.lines.read()
    matches_df = search(
        lines_df,
        at(0),
        at(60),
        matching={"service": "kafka|x"},
        containing_any=["timeout"],
    )

    assert values(matches_df, "log_id") == [2]
    assert re.search(r"PartitionFilters: \[.*log_date", get_physical_plan(matches_df))
    with pytest.raises(ValueError, match="721 hours"):
        search(lines_df, at(0), at(1, hours=721))


def test_dashboard_stores_list_panels_newest_first(spark, store, tmp_path):
    rows = [
        make_raw_log_row(log_id, "ERROR", seconds)
        for log_id, seconds in enumerate([5, 9, 9, 7])
    ]
    store.ingest(create_input_df(spark, "container_logs", rows))
    refresh_dashboard(store, f"{tmp_path}/dashboard", at(0), at(600))

    panel_rows = collect_records(
        StoredTable(spark, f"{tmp_path}/dashboard/lists").read()
    )
    for panel in ("error_stream", "container_tail"):
        assert [row["log_id"] for row in panel_rows if row["panel"] == panel] == [
            2,
            1,
            3,
            0,
        ]
    with pytest.raises(ValueError, match="721 hours"):
        refresh_dashboard(store, f"{tmp_path}/dashboard", at(0), at(hours=722))


def assert_frequency_estimates(result: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    frequent_messages = {
        message for message, count in exact_counts.items() if count >= total / 100
    }
    assert frequent_messages <= {row[0] for row in result}
    for message, estimate, total_lines in result:
        assert (
            exact_counts[message]
            >= total / 200
            >= abs(estimate - exact_counts[message])
        )
        assert total_lines == total


def test_frequent_error_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = Counter(
        re.sub("[0-9]+", "#", row["line"].partition("\n")[0])
        for row in run_sql(expected_sql.STORED_LINES, data_dir).to_pylist()
        if (row["level"] or "").upper() in ("ERROR", "FATAL", "CRITICAL")
    )
    assert_frequency_estimates(
        collect_tuples(queries.log_frequent_errors_approx(spark, data_dir)),
        exact_counts,
    )


def test_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    line_expr = (
        "CASE WHEN id % 100 = 0 THEN 'just frequent' WHEN id % 250 = 1 THEN 'too rare' "
        "ELSE translate(CAST(id AS string), '0123456789', 'abcdefghij') END AS line"
    )
    lines_df = spark.range(100_000, numPartitions=7).selectExpr(
        "'ERROR' AS level", line_expr
    )
    assert_frequency_estimates(
        collect_tuples(find_frequent_errors(lines_df)),
        Counter(values(lines_df, "line")),
    )


def test_classifier_halves_majority_baseline_errors_on_holdout(spark, sample_dir):
    result = [
        row[1:]
        for row in collect_tuples(queries.log_level_classifier(spark, sample_dir))
    ]
    assert {predicted for _, predicted in result} == {"DEBUG", "INFO", "WARN", "ERROR"}
    label_counts = Counter(level for level, _ in result if level)
    misclassified_count = sum(
        level != predicted for level, predicted in result if level
    )
    assert (
        misclassified_count <= (label_counts.total() - max(label_counts.values())) / 2
    )


def test_classifier_excludes_level_tokens_and_holdout_lines_from_training(spark):
    rows = [
        (0, at(0), "FATAL", "[FATAL] disk 1 is full"),
        (1, at(0), "info", "level=info request served"),
        (2, at(9), "INFO", "level=INFO disk 7 is full"),
        (3, at(9), None, "request served"),
        (4, at(9), "WARN", "WARN"),
    ]
    schema = "log_id bigint, received_at timestamp, level string, line string"
    lines_df = create_local_dataframe(spark, rows, schema)
    predictions = dict(
        collect_tuples(predict_levels(lines_df, at(9)), "log_id", "predicted_level")
    )
    assert (predictions[2], predictions[3]) == ("ERROR", "INFO")
    assert predictions[4] in ("ERROR", "INFO")
    assert values(predict_levels(lines_df, at(0)), "predicted_level") == ["INFO"] * 5


def test_templates_mask_numbers_and_variable_tokens_but_not_levels(spark):
    messages = [
        *(
            f"INFO user {name} logged in from 10.0.0.{i}\n"
            for i, name in enumerate("abcde")
        ),
        *(f"{level} disk is full\n" for level in ("INFO", "WARN", "ERROR", "FATAL")),
        *("ERROR crash\n" + "\tat Main.java:7\n" * depth for depth in (1, 9)),
        "job started\n",
        "job stopped\n",
        "",
    ]
    raw_df = create_input_df(
        spark, "container_logs", (make_raw_log_row(*row) for row in enumerate(messages))
    )
    assert dict(
        collect_tuples(mine_templates(get_storable_lines(raw_df)), "template", "lines")
    ) == {
        "INFO user <*> logged in from <*>.<*>.<*>.<*>": 5,
        **{f"{level} disk is full": 1 for level in ("INFO", "WARN", "ERROR", "FATAL")},
        "ERROR crash\n\tat Main.java:<*>": 2,
        "job started": 1,
        "job stopped": 1,
        "": 1,
    }


def test_values_learned_from_common_messages_are_masked_in_rare_messages(spark):
    tables = ["stock", "promo", "stores", "returns"]
    messages = [
        f"{verb} table {table}" for verb in ("merged", "locked") for table in tables
    ]
    rows = (
        make_raw_log_row(*row)
        for row in enumerate([*messages, "promo is gone", "table is gone"])
    )
    templates_df = mine_templates(
        get_storable_lines(create_input_df(spark, "container_logs", rows))
    )
    assert values(templates_df.where("lines = 1"), "template") == [
        "<*> is gone",
        "table is gone",
    ]


def test_templates_cover_every_stored_line_and_match_their_examples(spark, data_dir):
    lines_by_id = {
        row["log_id"]: row
        for row in run_sql(expected_sql.STORED_LINES, data_dir).to_pylist()
    }
    templates = collect_records(queries.log_template_mining(spark, data_dir))
    service_counts = Counter()
    for row in templates:
        service_counts[row["service"]] += row["lines"]
        template_first_line = row["template"].partition("\n")[0]
        example = lines_by_id[row["first_log_id"]]["line"].partition("\n")[0]
        assert re.fullmatch(
            ".+".join(map(re.escape, template_first_line.split(WILDCARD))), example
        )
    assert service_counts == Counter(line["service"] for line in lines_by_id.values())
    assert len({row["template"] for row in templates}) < len(lines_by_id) / 5
