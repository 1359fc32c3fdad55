from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, lit, unix_micros

from tests.support import (
    at,
    make_transaction,
    collect_records,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.functions.times import to_micros
from tillwatch.operators.joins import lookup_join
from tillwatch.sources import retention
from tillwatch.sources.databases import build_schema_scan, as_transactions
from tillwatch.sources.files import ConcurrentWriteError, Journal
from tillwatch.sources.inputs import (
    create_local_dataframe,
    ensure_parallelism,
    read_with_schema,
)
from tillwatch.sources.metastore import CatalogSchema
from tillwatch.sources.revising import MergeOnReadTable, replace_since
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_count,
    shared_folder,
    temporary_scratch,
)
from tillwatch.sources.tables import StoredTable

_ROWS_SCHEMA = "id bigint, time timestamp, day date"


def create_timestamped_df(spark, *hours: int):
    return create_local_dataframe(
        spark, [(h, at(hours=h), at(hours=h).date()) for h in hours], _ROWS_SCHEMA
    )


def parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark, str(tmp_path), _ROWS_SCHEMA, partition_by="day", sort_by=["time"]
    )


def test_table_can_be_read_from_path_alone(spark, tmp_path, table):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    table.append(create_timestamped_df(spark, 1, 30))
    table.append(create_timestamped_df(spark, 2))

    reopened = StoredTable(spark, str(tmp_path))
    assert collect_tuples(reopened.read()) == collect_tuples(
        create_timestamped_df(spark, 1, 2, 30)
    )
    assert reopened.partitions() == ["2026-07-01", "2026-07-02"]
    assert (tmp_path / "day=2026-07-02").is_dir()


def test_rows_are_sorted_within_files(spark, tmp_path, table):
    table.append(create_timestamped_df(spark, 9, 3, 30, 7, 1, 25, 5))
    for file in parquet_files(tmp_path):
        ids = pq.ParquetFile(file).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    spark, table
):
    table.append(create_timestamped_df(spark, 1, 30))
    snapshot_df = table.read()
    second_day_dirs = table.folders(["2026-07-02"])
    table.replace(create_timestamped_df(spark, 5), ["2026-07-01"])

    assert values(table.read(), "id") == [5, 30]
    assert table.folders(["2026-07-02"]) == second_day_dirs
    assert values(snapshot_df, "id") == [1, 30]


def test_failed_write_leaves_rows_and_marks_unchanged(spark, table):
    table.append(create_timestamped_df(spark, 1), batch=1)
    failing_df = (
        create_timestamped_df(spark, 2, 3)
        .repartition(2)
        .where(assert_true(col("id") < 3).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, batch=2)
    assert (values(table.read(), "id"), table.mark("batch")) == ([1], 1)


def test_task_retries_do_not_duplicate_rows_or_counts(
    spark, tmp_path, without_broadcasts
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    table = StoredTable(spark, str(tmp_path))
    table.append(df)
    assert values(table.read(), "id") == list(range(60_000))
    assert materialize_with_count(df)[1] == 60_000

    keyed_df = df.withColumn("key", lit(0))
    lookup_df = spark.range(2).toDF("key")
    assert values(lookup_join(keyed_df, lookup_df, ["key"]), "id") == list(
        range(60_000)
    )


def test_insert_absent_skips_existing_keys(spark, table):
    table.insert_absent(create_timestamped_df(spark, 1, 2), ["id"])
    table.insert_absent(
        create_timestamped_df(spark, 2, 3), ["id"], ["2026-07-01"], among=col("id") >= 2
    )
    assert values(table.read(), "id") == [1, 2, 3]


def test_deduplicating_on_insert_matches_inserting_distinct_rows(spark, tmp_path):
    actual, expected = (
        StoredTable(spark, f"{tmp_path}/{name}", _ROWS_SCHEMA, "day") for name in "ab"
    )
    day, keys = date(2026, 7, 1), ["day", "id"]
    initial_rows = [
        (1, at(1), day),
        (1, at(2), day),
        (1, None, day),
        (None, at(3), day),
    ]
    for batch in (
        initial_rows * 2,
        [],
        [*initial_rows, (1, at(4), day), (2, None, day)] * 2,
    ):
        batch_df = create_local_dataframe(spark, batch, _ROWS_SCHEMA)
        actual.insert_absent(batch_df, keys, drop_copies=True)
        expected.insert_absent(batch_df.distinct(), keys)
    assert collect_tuples(actual.read()) == collect_tuples(expected.read())
    assert values(actual.read(), "id") == [1, 1, 1, 2, None, None]


def test_replace_since_does_not_rewrite_earlier_partitions(spark, table):
    table.append(create_timestamped_df(spark, 1, 29, 30, 60))
    first_day_dirs = table.folders(["2026-07-01"])
    replace_since(
        table,
        create_timestamped_df(spark, 31),
        unix_micros("time"),
        to_micros(at(hours=30)),
    )
    assert values(table.read(), "id") == [1, 29, 31]
    assert table.folders(["2026-07-01"]) == first_day_dirs


def test_merge_on_read_compaction_persists_merged_rows(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), lambda df: df.distinct())
    for hours in ([1, 2], [2, 3]):
        table.append(create_timestamped_df(spark, *hours))
    assert values(table.read(), "id") == [1, 2, 3]
    table.compact()
    assert values(table.read_changes(), "id") == [1, 2, 3]


def test_reclaim_waits_for_grace_period_and_deletes_only_own_files(
    spark, tmp_path, table
):
    table.append(create_timestamped_df(spark, 1))
    later_run = StoredTable(spark, str(tmp_path))
    later_run.append(create_timestamped_df(spark, 30, 60))
    retention.expire(later_run, "time", at(hours=48))
    statuses = [
        [folder.status for folder in retention.reclaim(later_run, at(hours=hours))]
        for hours in (70, 71, 72, 72)
    ]
    assert statuses == [["waiting"] * 2] * 2 + [
        ["left to delete", "freed"],
        ["left to delete"],
    ]
    assert len(parquet_files(tmp_path)) == 2
    (remaining,) = retention.reclaim(StoredTable(spark, str(tmp_path)), at(hours=99))
    assert (
        remaining.withdrawn_at == at(hours=70)
        and remaining.files == 1
        and remaining.size > 0
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_compaction_merges_small_files_and_is_idempotent(spark, tmp_path, partition_by):
    table = StoredTable(spark, str(tmp_path), _ROWS_SCHEMA, partition_by)
    for hour in (1, 2, 3):
        table.append(create_timestamped_df(spark, hour))

    assert len(table.compact()) == 1
    assert table.compact() == []
    table.discard_own_superseded()
    assert len(parquet_files(tmp_path)) == 1
    assert values(table.read(), "id") == [1, 2, 3]


def test_compaction_skips_partition_split_by_rebalance(spark, tmp_path, table):
    df = spark.range(4000, numPartitions=4).crossJoin(
        create_timestamped_df(spark, 1).drop("id")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        table.append(df)
        assert len(parquet_files(tmp_path)) > 1 and table.compact() == []
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")

    table.replace(df, arranged=True)
    assert table.compact() == ["2026-07-01"]
    assert values(table.read(), "id") == list(range(4000))


def test_retention_audit_recounts_only_changed_partitions(spark, table, monkeypatch):
    rows_in_storage = retention.rows_in_storage
    days_read = []

    def spy_rows_in_storage(*args):
        counts_df = rows_in_storage(*args)
        days_read.append(
            sorted({int(Path(file).parts[-3][-2:]) for file in counts_df.inputFiles()})
        )
        return counts_df

    monkeypatch.setattr(retention, "rows_in_storage", spy_rows_in_storage)
    table.append(create_timestamped_df(spark, 1, 29, 30, 31, 40, 60))
    run_times = [at(hours=hours) for hours in (60, 61, 62)]
    retention.run_audited_retention(
        table, ["id"], "time", timedelta(hours=30), run_times
    )
    assert days_read == [[1, 2, 3], [2], [2], [2]]


def test_retention_audit_counts_duplicates_and_null_keys_once(spark, table):
    """A row with a null day matches no date partition, so the audit doesn't count it as stored."""
    nulls_df = create_local_dataframe(
        spark, [(None, at(hours=2), date(2026, 7, 1)), (7, None, None)], _ROWS_SCHEMA
    )
    for _ in range(2):
        table.append(create_timestamped_df(spark, 1, 29, 30, 30, 60).union(nulls_df))
    run_times = [at(hours=hours) for hours in (60, 61, 62)]
    audit_df = retention.run_audited_retention(
        table, ["id"], "time", timedelta(hours=30), run_times
    )

    days = [date(2026, 7, 1), date(2026, 7, 2), date(2026, 7, 3), None]
    counts = {
        1: [(0, 2, 0), (1, 1, 0), (1, 0, 0), (0, 0, 1)],
        2: [(0, 2, 0), (0, 2, 0), (1, 0, 0), (0, 0, 1)],
        3: [(0, 0, 2), (0, 1, 1), (1, 0, 0), (0, 0, 1)],
    }
    assert collect_tuples(audit_df) == [
        (n, day, *row) for n in counts for day, row in zip(days, counts[n])
    ]


def test_retention_audit_detects_missing_file_in_untouched_partition(
    spark, tmp_path, table, monkeypatch
):
    table.append(create_timestamped_df(spark, 30, 60))
    (file,) = parquet_files(tmp_path / "day=2026-07-03")
    monkeypatch.setattr(retention, "expire", lambda *_: file.unlink())
    audit_df = retention.run_audited_retention(
        table, ["id"], "time", timedelta(days=9), [at(hours=60)]
    )
    assert collect_tuples(audit_df) == [
        (1, date(2026, 7, 2), 1, 0, 0),
        (1, date(2026, 7, 3), 0, 0, 1),
    ]


def test_superseded_files_from_another_run_are_listed_but_not_deleted(
    spark, tmp_path, table
):
    table.append(create_timestamped_df(spark, 1))
    earlier_files = parquet_files(tmp_path)

    later_run = StoredTable(spark, str(tmp_path))
    later_run.replace(create_timestamped_df(spark, 2))
    later_run.discard_own_superseded()
    assert earlier_files < parquet_files(tmp_path)
    assert later_run.superseded() == [f"file:{file.parent}" for file in earlier_files]


def test_retention_keeps_row_exactly_at_cutoff(spark, tmp_path, table):
    table.append(create_timestamped_df(spark, 1, 29, 30, 31, 60))
    report_df = retention.maintain_and_report(table, "time", at(hours=30), ["day"])

    assert collect_tuples(report_df) == [
        (date(2026, 7, 1), 1, 0, None),
        (date(2026, 7, 2), 3, 2, at(hours=30)),
        (date(2026, 7, 3), 1, 1, at(hours=60)),
    ]
    assert (
        sum(pq.ParquetFile(file).metadata.num_rows for file in parquet_files(tmp_path))
        == 3
    )
    folders = table.folders()
    retention.maintain(table, "time", at(hours=30))
    assert table.folders() == folders


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    stale_writer = Journal(spark, str(tmp_path))
    for version in range(11):
        writer.append({"n": version}, after=version)
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append({"n": -1}, after=10)
    assert stale_writer.latest() == (11, {"n": 10})


def test_temporary_scratch_removes_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert shared_folder(spark) in file
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    def mock_session(master: str, conf: dict) -> Mock:
        return Mock(
            conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    assert (
        shared_folder(mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )
    assert Path(shared_folder(mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session("yarn", {}))


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    parallel_df = spark.range(100, numPartitions=4)
    assert ensure_parallelism(parallel_df) is parallel_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == 4
    )


def test_rejects_json_with_schema_mismatch(spark, tmp_path):
    # A synthetic record that deliberately violates the schema.
    (tmp_path / "lines.json").write_text('{"line_id": "seven"}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_with_schema(spark, str(tmp_path), "statsd_lines", "json").collect()


def test_catalog_table_exposes_only_current_snapshot(spark, tmp_path, table):
    table.append(create_timestamped_df(spark, 1, 30))
    table.replace(create_timestamped_df(spark, 2), ["2026-07-01"])
    schema = CatalogSchema(spark, "declared")
    schema.create_if_absent(str(tmp_path / "schema"))
    schema.declare_stored("hours", table, "It's a test.", {"id": "The hour."})

    assert values(spark.table("declared.hours"), "id") == [2, 30]
    (scan,) = collect_records(schema.scan(scanned_at=at()))
    assert (scan["table_fqn"], scan["description"]) == (
        "spark.declared.hours",
        "It's a test.",
    )
    assert list(scan["table_fields"][0].values()) == ["id", "bigint", "The hour.", None]


def test_registration_does_not_drop_managed_table(spark, tmp_path, table):
    table.append(create_timestamped_df(spark, 1))
    schema = CatalogSchema(spark, "occupied")
    schema.create_if_absent(str(tmp_path / "schema"))
    spark.range(5).write.saveAsTable("occupied.hours")

    with pytest.raises(ValueError, match="not an external table"):
        schema.declare_stored("hours", table, "", {})
    assert spark.table("occupied.hours").count() == 5


def test_database_rows_are_converted_to_declared_schema(spark):
    expected_df = create_input_df(spark, "pos_transactions", [make_transaction("a")])
    source_df = expected_df.withColumnRenamed("event_time", "timestamp").withColumn(
        "quantity", lit(2)
    )
    actual_df = as_transactions(source_df, "timestamp")
    assert (actual_df.dtypes, collect_tuples(actual_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )


def test_builds_schema_scan_from_information_schema(spark):
    tables = [
        ("shop", "sales", "BASE TABLE"),
        ("shop", "none", "VIEW"),
        ("system", "x", "VIEW"),
    ]
    columns = [
        ("shop", "sales", "amount", 2, "numeric"),
        ("shop", "sales", "id", 1, "bigint"),
    ]
    key_ddl = "table_schema string, table_name string"
    scan_df = build_schema_scan(
        create_local_dataframe(spark, tables, f"{key_ddl}, table_type string"),
        create_local_dataframe(
            spark,
            columns,
            f"{key_ddl}, column_name string, ordinal_position int, data_type string",
        ),
        "db",
        "postgres",
        at(),
        create_local_dataframe(
            spark,
            [
                ("shop", "sales", "", "All sales", ""),
                ("shop", "sales", "id", "", "shop.orders.id"),
            ],
            f"{key_ddl}, column_name string, description string, target string",
        ),
    )
    metadata = collect_tuples(
        scan_df.where("table_kind = 'table'"), "description", "table_fields.refers_to"
    )
    assert metadata == [("All sales", ["db.shop.orders.id", None])]
    assert scan_df.dtypes == create_input_df(spark, "schema_scans", []).dtypes
    assert collect_tuples(
        scan_df, "table_fqn", "table_kind", "table_fields.field_name"
    ) == [
        ("db.shop.none", "view", None),
        ("db.shop.sales", "table", ["id", "amount"]),
    ]
