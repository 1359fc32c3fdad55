import re
from itertools import cycle

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    read_input_records,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.catalog import expected_sql, manifest, search
from tillwatch.catalog.scans import Catalog, get_current_tables
from tillwatch.catalog.search import SearchIndex
from tillwatch.sources.inputs import create_local_dataframe, read_input


def test_harvest_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    scans = read_input_records(odd_dir, "schema_scans")
    for weeks in ([3], [0, 2], [1, 3]):
        batch = [
            scan
            for scan in scans
            if scan["scanned_at"] in [at(weeks=week) for week in weeks]
        ]
        catalog = Catalog(spark, str(tmp_path))
        catalog.harvest(create_input_df(spark, "schema_scans", batch))

    assert_matches_sql(catalog.columns(), expected_sql.CATALOG_COLUMNS, odd_dir)
    expected_df = get_current_tables(
        read_input(spark, odd_dir, "schema_scans"), "description"
    )
    assert collect_tuples(catalog.current(), *expected_df.columns) == collect_tuples(
        expected_df
    )


@pytest.fixture(scope="module")
def best_tables(spark, tmp_path_factory):
    """Provide a function that searches a small index and returns ranked table names per query."""
    tables = [
        {"table_fqn": "db.revenue", "description": "Daily figures"},
        {
            "table_fqn": "db.orders",
            "table_fields": [{"field_name": "net_revenue"}, None],
        },
        {"table_fqn": "db.summary", "description": "Bản TỔNG HỢP đơn"},
        {"table_fqn": "db.stock"},
    ]
    nodes = [
        {"table_fqn": "db.stock", "description": "On the shelves"},
        {"table_fqn": "db.gone"},
    ]
    index = SearchIndex(spark, str(tmp_path_factory.mktemp("index")))
    index.build(
        create_input_df(spark, "schema_scans", tables),
        create_input_df(spark, "model_nodes", nodes),
    )

    def search_tables(*queries: str) -> list[list[str]]:
        hits = collect_tuples(
            index.search(create_local_dataframe(spark, zip(queries), "question string"))
        )
        return [[hit[2] for hit in hits if hit[0] == query] for query in queries]

    return search_tables


def test_search_ranks_table_name_and_multi_term_matches_higher(best_tables):
    one_term_hits, two_term_hits = best_tables("revenue", "net revenue")
    assert (one_term_hits, two_term_hits) == (
        ["db.revenue", "db.orders"],
        ["db.orders", "db.revenue"],
    )


def test_search_tolerates_one_typo(best_tables):
    *one_typo_hits, two_typo_hits = best_tables(
        "revnue", "revennue", "ravenue", "reveune", "ravenua"
    )
    assert (one_typo_hits, two_typo_hits) == ([["db.revenue", "db.orders"]] * 4, [])


def test_search_results_are_unchanged_above_term_limit(best_tables, monkeypatch):
    expected = best_tables("revenue", "stock")
    monkeypatch.setattr(search, "_MAX_NAMED_WORDS", 1)
    assert best_tables("revenue", "stock") == expected


def test_search_ignores_accents_and_includes_manifest(best_tables):
    results = best_tables("tong hop", "don", "shelves", "gone", "")
    assert results == [["db.summary"], ["db.summary"], ["db.stock"], [], []]


def test_search_finds_tables_by_misspelled_name(spark, sample_dir, tmp_path):
    scans_df = read_input(spark, sample_dir, "schema_scans")
    tables_df = get_current_tables(scans_df, "description", "table_fields")
    expected_by_query = {}
    for name, typo_pos in zip(values(tables_df, "table_fqn")[::5], cycle([1, 2, 3])):
        longest = max(re.findall("[a-z]+", name), key=len)
        expected_by_query[
            name.replace(longest, longest[:typo_pos] + longest[typo_pos + 1 :])
        ] = name

    index = SearchIndex(spark, str(tmp_path))
    index.build(tables_df, read_input(spark, sample_dir, "model_nodes"))
    hits = collect_tuples(
        index.search(
            create_local_dataframe(spark, zip(expected_by_query), "question string")
        )
    )
    top_3_matches = [
        hit for hit in hits if hit[1] <= 3 and expected_by_query[hit[0]] == hit[2]
    ]
    assert len(top_3_matches) >= 0.9 * len(expected_by_query)


def test_docs_coverage_matches_expected_values(spark):
    docs = [
        {"field_name": "id", "description": "The key", "tests": ["unique"]},
        {"field_name": "gone", "description": "Dropped", "tests": ["not_null"]},
        {"field_name": "blank", "description": " "},
    ]
    fields = [{"field_name": name} for name in ("id", "blank", "bare")]
    fields.append({"field_name": "commented", "description": "From the database"})
    nodes_df = create_input_df(
        spark, "model_nodes", [{"table_fqn": "db.shop.a", "field_docs": docs}]
    )
    tables_df = create_input_df(
        spark, "schema_scans", [{"table_fqn": "db.shop.a", "table_fields": fields}]
    )
    coverage_df = manifest.compute_docs_coverage(
        manifest.build_documentation(nodes_df, tables_df)
    )
    assert collect_tuples(coverage_df) == [("db.shop", 1, 4, 2, 1, 1, 50)]
