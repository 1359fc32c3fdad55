import json

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    read_input_records,
    create_input_df,
    collect_tuples,
)
from tillwatch.lineage import expected_sql
from tillwatch.lineage.analysis import compute_change_impact, get_dataset_lineage
from tillwatch.lineage.events import parse_events
from tillwatch.lineage.store import LineageStore
from tillwatch.sources.inputs import create_local_dataframe, read_input


def test_parse_events_skips_invalid_inputs_and_flags_invalid_required_fields(spark):
    # Synthetic events that are deliberately malformed.
    inputs = [{"namespace": "db", "name": "a"}] * 2 + [
        {"namespace": "db", "name": 1},
        None,
        "db.b",
    ]
    event = {
        "eventType": "START",
        "eventTime": at().isoformat(),
        "run": {"runId": "r"},
        "job": {"name": "j"},
        "inputs": inputs,
    }
    payloads = [event, event | {"run": {"runId": 1}}, event | {"inputs": "none"}]
    rows = (
        {"event_id": n, "payload": json.dumps(payload)}
        for n, payload in enumerate(payloads)
    )
    parsed_df = parse_events(create_input_df(spark, "lineage_events", rows))
    assert collect_tuples(
        parsed_df, "event_id", "is_readable", "inputs", "outputs"
    ) == [
        (0, True, ["db.a"], []),
        (1, False, ["db.a"], []),
        (2, True, [], []),
    ]


def test_ingest_handles_overlapping_batches_and_crash_between_table_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    events = read_input_records(odd_dir, "lineage_events")
    LineageStore(spark, str(tmp_path)).ingest(
        create_input_df(spark, "lineage_events", events[100:])
    )

    failing_store = LineageStore(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.edges, "replace", None)
    with pytest.raises(TypeError):
        failing_store.ingest(create_input_df(spark, "lineage_events", events[50:110]))

    store = LineageStore(spark, str(tmp_path))
    store.ingest(create_input_df(spark, "lineage_events", events[:60]))
    assert_matches_sql(store.read(), expected_sql.EDGE_HISTORY, odd_dir)
    raw_df = read_input(spark, odd_dir, "lineage_events")
    invalid_df = parse_events(raw_df).where("NOT is_readable")
    assert collect_tuples(store.quarantine.read()) == collect_tuples(
        invalid_df, *raw_df.columns
    )


def test_dataset_lineage_lists_upstream_and_downstream_datasets(spark):
    links = [
        ("raw", "staged"),
        ("staged", "mart"),
        ("mart", "report"),
        ("raw", "other"),
    ]
    edges_df = create_local_dataframe(
        spark, links, "upstream string, downstream string"
    )
    lineage_df = get_dataset_lineage(
        edges_df, create_local_dataframe(spark, [("staged",)], "dataset string")
    )
    assert collect_tuples(lineage_df, "direction", "related", "depth") == [
        ("downstream", "mart", 1),
        ("downstream", "report", 2),
        ("upstream", "raw", 1),
    ]


def test_change_impact_lists_each_dataset_once_with_nearest_cause(spark):
    job_runs = [
        (["a"], ["b"], 5),
        (["b", "x"], ["c"], 1),
        (["c"], ["d"], 9),
        (["y"], ["z"], 9),
    ]
    events_df = create_local_dataframe(
        spark,
        [
            ("COMPLETE", inputs, outputs, at(days=day))
            for inputs, outputs, day in job_runs
        ],
        "event_type string, inputs array<string>, outputs array<string>, event_time timestamp",
    )
    changes_df = create_local_dataframe(
        spark,
        [
            ("a", "dropped", at(days=2)),
            ("x", "retyped", at(days=3)),
            ("y", "added", at(days=3)),
        ],
        "table_fqn string, change_kind string, scanned_at timestamp",
    )
    assert collect_tuples(
        compute_change_impact(changes_df, events_df).drop("changed_at")
    ) == [
        ("a", 0, "a", 0, False),
        ("b", 1, "a", 1, True),
        ("c", 1, "x", 2, False),
        ("d", 2, "x", 2, True),
        ("x", 0, "x", 0, False),
    ]
