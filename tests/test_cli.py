"""End-to-end tests that chain CLI commands into typical workflows."""

import shutil

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_transaction,
    create_input_df,
    values,
)
from tillwatch.alerts.evaluation import ANNOTATIONS
from tillwatch.alerts.expected_sql import FIRED_ALERTS
from tillwatch.alerts.settings import DEFAULT_SETTINGS_TOML
from tillwatch.cli.main import REFUSED, TESTS_FAILED, main
from tillwatch.logs.search import filter_time_range
from tillwatch.metrics.expected_sql import CURRENT_SERIES
from tillwatch.retail.expected_sql import REVENUE_BY_REGION
from tillwatch.sources.tables import StoredTable


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Provide a CLI runner that expands the IN and OUT path placeholders and returns the output."""
    placeholders = {"IN": data_root / "sf0.001", "OUT": tmp_path}

    def run_command(command: str, expected_exit_code: int = 0) -> str:
        arg_parts = (arg.partition("/") for arg in command.split())
        argv = [
            f"{placeholders.get(prefix, prefix)}{sep}{rest}"
            for prefix, sep, rest in arg_parts
        ]
        assert main(argv) == expected_exit_code
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, f"{tmp_path}/{name}").read()


def test_failed_data_tests_are_reported_in_exit_code_and_output(run):
    run("run-tests --source IN/pos_transactions.parquet --output OUT --tag staging")
    output = run(
        "run-tests --source IN/pos_transactions.parquet --output OUT", TESTS_FAILED
    )
    assert "failed tests: accepted_values on source." in output


def test_quality_gate_failure_triggers_notification(run, stored, spark, tmp_path):
    create_input_df(
        spark, "pos_transactions", [make_transaction("twice")] * 2
    ).write.parquet(f"{tmp_path}/source")
    run("daily-run --source OUT/source --output OUT --schema gated", TESTS_FAILED)
    run("monitor-runs --output OUT")
    assert "[FIRING:1] AirflowDagFailed" in values(stored("monitoring/outbox"), "title")
    assert stored("monitoring/dropped").isEmpty()


def test_missing_input_is_rejected_before_any_write(run, tmp_path):
    assert "nothing at" in run("daily-run --source OUT/typo --output OUT", REFUSED)
    assert "does not exist" in run("ingest-logs --logs OUT/typo --store OUT", REFUSED)
    assert not list(tmp_path.iterdir())


def test_log_store_lifecycle(run, stored):
    assert "no log store" in run("search-logs --store OUT", REFUSED)
    run("ingest-logs --logs IN/container_logs.parquet --store OUT")
    july_args = "--start 2026-07-01 --end 2026-07-31"
    assert "ERROR" in run(
        f"search-logs --store OUT {july_args} --label level ERROR --match service k.*"
    )
    assert "721 hours" in run("search-logs --store OUT --start 2020-01-01", REFUSED)

    run(f"refresh-dashboard --store OUT --output OUT/dashboard {july_args}")
    levels_df = stored("dashboard/figures").where("panel = 'level_distribution'")
    july_logs_df = filter_time_range(stored("lines"), at(), at(days=30)).where(
        "project IS NOT NULL"
    )
    assert sum(values(levels_df, "amount")) == july_logs_df.count() > 0
    assert not stored("dashboard/series").isEmpty()

    assert "waiting: 1 files" in run(
        "maintain-logs --store OUT --now 2026-07-31 --keep-days 10"
    )
    assert str(min(values(stored("lines"), "log_date"))) == "2026-07-21"
    assert "log_date=2026-07-20" in run("list-superseded OUT/lines")


def test_metrics_export_rule_evaluation_and_alert_routing(
    run, stored, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    run("export-metrics --lines IN/statsd_lines.parquet --output OUT")
    assert_matches_sql(stored("series"), CURRENT_SERIES, data_dir)

    run(
        "store-samples --samples IN/metric_samples.parquet --output OUT --now 2026-07-02"
    )
    run("evaluate-rules --samples OUT/samples --output OUT --route")
    assert_matches_sql(stored("alerts").drop(*ANNOTATIONS), FIRED_ALERTS, data_dir)
    assert "[FIRING:" in run("show OUT/outbox")

    (tmp_path / "own.toml").write_text(
        DEFAULT_SETTINGS_TOML.replace("slack-", "pager-")
    )
    run(
        "route-alerts --posts IN/alert_posts.parquet --output OUT/a --settings OUT/own.toml"
    )
    run(
        "monitor --lines IN/statsd_lines.parquet --output OUT/b --settings OUT/own.toml"
    )
    for outbox in ("a/outbox", "b/outbox"):
        assert {receiver[:6] for receiver in values(stored(outbox), "receiver")} == {
            "pager-"
        }


def test_stream_processes_available_data_and_stops(run, stored, data_root, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_root / "sf0.001" / "lineage_events.parquet", tmp_path / "inbox")
    run("stream lineage --inbox OUT/inbox --output OUT")
    assert stored("jobs").count() > 0
    assert "as_of" in run("show-stream lineage --output OUT")


def test_named_query_result_can_be_saved(run, stored, data_root):
    run("query source_verify_revenue --data IN --save-to OUT/result")
    assert_matches_sql(stored("result"), REVENUE_BY_REGION, str(data_root / "sf0.001"))
