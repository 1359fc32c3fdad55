from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    assert_near_rank,
    at,
    read_input_records,
    make_transaction,
    collect_records,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.retail import products, queries
from tillwatch.retail.baseline import compute_revenue_baseline
from tillwatch.retail.loading import SourceTable, build_constraint_report
from tillwatch.retail.staging import StagingConfig, stage_transactions
from tillwatch.sources.tables import StoredTable


def read_valid_sales(data_dir: str) -> list[dict]:
    rows = read_input_records(data_dir, "pos_transactions")
    return [row for row in rows if row["quantity"] > 0 and row["total_amount"] > 0]


def test_staging_handles_tier_day_and_region_code_edge_cases(spark):
    saturday_night = at(days=4, microseconds=-1)
    rows = [
        make_transaction(
            "a",
            total_amount=Decimal("99999.99"),
            region="hn",
            event_time=saturday_night,
        ),
        make_transaction(
            "b", total_amount=Decimal(100_000), region="DN", event_time=at(days=4)
        ),
        make_transaction(
            "c", total_amount=Decimal(500_000), region=None, unit_price=Decimal(-1)
        ),
        make_transaction("no amount", total_amount=Decimal(0)),
        make_transaction("no quantity", quantity=None),
        make_transaction(None),
    ]
    staged_df = stage_transactions(create_input_df(spark, "pos_transactions", rows))
    columns = (
        "transaction_id",
        "transaction_tier",
        "region_name",
        "day_of_week",
        "transaction_hour",
    )
    assert collect_tuples(staged_df, *columns) == [
        ("a", "low_value", "Unknown", 6, 23),
        ("b", "medium_value", "Đà Nẵng", 0, 0),
        ("c", "high_value", "Unknown", 3, 0),
    ]


def test_min_date_filter_starts_at_midnight_utc(spark):
    rows = [
        make_transaction("before", event_time=at(microseconds=-1)),
        make_transaction("from"),
    ]
    config = StagingConfig(min_date=date(2026, 7, 1))
    staged_df = stage_transactions(
        create_input_df(spark, "pos_transactions", rows), config
    )
    assert values(staged_df, "transaction_id") == ["from"]


@pytest.fixture
def source_table(spark, tmp_path) -> SourceTable:
    table = SourceTable(spark, str(tmp_path))
    table.mirror(
        create_input_df(
            spark,
            "pos_transactions",
            [make_transaction("old", total_amount=Decimal(0))],
        )
    )
    return table


@pytest.fixture
def feed(spark):
    messages = [
        make_transaction("old", total_amount=Decimal(7)),
        make_transaction("new", region="too long", quantity=40_000),
        make_transaction("new", total_amount=Decimal(0), quantity=3),
        make_transaction("new", total_amount=Decimal(9)),
        make_transaction("new", total_amount=Decimal(8)),
    ]
    return create_input_df(
        spark,
        "pos_feed",
        (message | {"feed_id": i} for i, message in enumerate(messages)),
    )


def test_bootstrap_is_idempotent(source_table, feed):
    for _ in range(2):
        source_table.bootstrap(feed)
        stored = collect_tuples(
            source_table.read(), "transaction_id", "total_amount", "insert_time"
        )
        assert stored == [("new", 150, at()), ("old", 100, None)]
        quarantined = collect_tuples(
            source_table.quarantine.read(), "feed_id", "violation", "bad_columns"
        )
        assert quarantined == [(1, "too_large", "quantity,region")]


def test_strict_load_is_idempotent(source_table, feed):
    first_outcomes = dict(
        collect_tuples(source_table.load_strictly(feed), "feed_id", "outcome")
    )
    second_outcomes = dict(
        collect_tuples(source_table.load_strictly(feed), "feed_id", "outcome")
    )
    rejected = {0: "already_present", 1: "too_large", 2: "not_positive"}
    assert first_outcomes == rejected | {3: "inserted", 4: "repeated"}
    assert second_outcomes == rejected | {3: "already_present", 4: "already_present"}
    assert collect_tuples(source_table.read(), "transaction_id", "total_amount") == [
        ("new", 9),
        ("old", 0),
    ]
    assert values(source_table.quarantine.read(), "feed_id") == [1, 2]


def test_product_master_csv_round_trip(spark, tmp_path):
    names = [
        ' a, "b" ',
        "a\nb",
        "a\r\nb",
        "\r",
        "",
        '""',
        "\\",
        "#1",
        "null",
        "Sữa 🥛",
        None,
    ]
    prices = [None, Decimal("1.50")]
    rows = [
        {
            "product_id": name or f"id{i}",
            "product_name": name,
            "list_price": prices[i % 2],
        }
        for i, name in enumerate(names)
    ]
    master_df = create_input_df(spark, "product_master", rows)
    table = StoredTable(spark, f"{tmp_path}/list")
    table.replace(
        create_input_df(spark, "product_master", [{"product_id": "outdated"}])
    )
    products.export_csv(master_df, f"{tmp_path}/csv")
    for _ in range(2):
        products.refresh_from_csv(table, f"{tmp_path}/csv")
        assert collect_tuples(table.read()) == collect_tuples(master_df)


# Synthetic CSV files, intentionally invalid.
@pytest.mark.parametrize(
    "content",
    [
        "product_id,name,category,list_price\nA,Milk,dairy,1\n",
        "product_id,name,category,list_price\n",
        "product_id,product_name,category,list_price\nA,Milk,dairy,cheap\n",
        "",
    ],
    ids=["wrong header", "only a wrong header", "bad price", "no bytes"],
)
def test_invalid_csv_leaves_product_table_unchanged(spark, tmp_path, content):
    table = StoredTable(spark, f"{tmp_path}/list")
    table.replace(create_input_df(spark, "product_master", [{"product_id": "kept"}]))
    (tmp_path / "new.csv").write_text(content)
    with pytest.raises(Exception, match="header|MALFORMED|FAILED_READ_FILE"):
        products.refresh_from_csv(table, f"{tmp_path}/new.csv")
    assert values(table.read(), "product_id") == ["kept"]


def test_transaction_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for sale in read_valid_sales(data_dir):
        amounts_by_group[sale["region"], sale["category"]].append(sale["total_amount"])

    result = collect_records(queries.transaction_value_quantiles(spark, data_dir))
    assert len(result) == len(amounts_by_group)
    for row in result:
        sorted_amounts = sorted(
            amounts_by_group[row["region"], row["product_category"]]
        )
        exact_stats = row["transactions"], row["min_amount"], row["max_amount"]
        assert exact_stats == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for percentile in (50, 90, 99):
            assert_near_rank(
                row[f"p{percentile}_amount"], sorted_amounts, percentile / 100
            )


def test_terminal_reach_is_close_to_exact_distinct_count(spark, data_dir):
    sales = read_valid_sales(data_dir)
    first_sale_dates = {}
    terminals = defaultdict(list)
    for sale in sorted(sales, key=lambda sale: sale["event_time"]):
        product_id = sale["product_id"]
        day = sale["event_time"].date()
        week_start = day - timedelta(day.weekday())
        first_sale_date = first_sale_dates.setdefault(product_id, day)
        for period in (("day", day), ("week", week_start), ("all", first_sale_date)):
            terminals[product_id, *period].append(sale["pos_id"])

    result = collect_tuples(queries.terminal_reach_approx(spark, data_dir))
    assert [row[:3] for row in result] == sorted(terminals)
    for *period, transaction_count, estimate in result:
        terminal_ids = terminals[tuple(period)]
        assert transaction_count == len(terminal_ids)
        assert estimate == pytest.approx(len(set(terminal_ids)), rel=0.05)


def test_revenue_baseline_outperforms_mean_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sales = read_valid_sales(data_dir)
    last_date = max(sale["event_time"] for sale in sales).date()
    train_revenue = defaultdict(Decimal)
    actual_revenue = defaultdict(Decimal)
    for sale in sales:
        day, group = sale["event_time"].date(), (sale["region"], sale["category"])
        actual_revenue[day, *group] += sale["total_amount"]
        if 7 <= (last_date - day).days < 28:
            train_revenue[group] += sale["total_amount"]

    result = collect_tuples(queries.revenue_baseline_model(spark, data_dir))
    holdout_keys = sorted(
        (last_date - timedelta(offset), *group)
        for offset in range(7)
        for group in train_revenue
    )
    assert [row[:4] for row in result] == [
        (*key, actual_revenue[key]) for key in holdout_keys
    ]
    model_error = sum(abs(row[4] - float(row[3])) for row in result)
    mean_forecast_error = sum(
        abs(train_revenue[row[1:3]] / 21 - row[3]) for row in result
    )
    assert model_error <= 0.9 * float(mean_forecast_error)


def test_revenue_baseline_excludes_holdout_week_from_training(spark):
    def predict_revenue(last_amount: int) -> list[tuple]:
        rows = [
            make_transaction(str(day), event_time=at(days=day)) for day in range(21)
        ]
        rows.append(
            make_transaction(
                "last", event_time=at(days=27), total_amount=Decimal(last_amount)
            )
        )
        rows.append(make_transaction("untrained", event_time=at(days=26), region="HP"))
        baseline_df = compute_revenue_baseline(
            stage_transactions(create_input_df(spark, "pos_transactions", rows))
        )
        return collect_tuples(baseline_df, "region", "expected_revenue")

    assert predict_revenue(1) == predict_revenue(10**9) == [("HN", 100.0)] * 7


def test_constraint_report_counts_all_violations_per_row(spark):
    rows = [
        make_transaction("sound"),
        make_transaction(None, quantity=-40_000),
        make_transaction("b", quantity=0, region="far away"),
    ]
    assert collect_tuples(
        build_constraint_report(create_input_df(spark, "pos_feed", rows)).where(
            "violations > 0"
        )
    ) == [
        ("missing_value", "transaction_id", 1, 3),
        ("not_positive", "quantity", 2, 3),
        ("too_large", "quantity", 1, 3),
        ("too_large", "region", 1, 3),
    ]
