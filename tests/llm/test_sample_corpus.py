"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain import positions_to_spans, jaccard_groups, find_duplicate_positions
from tests.llm.test_tokenization import both_tokenizers, pack_token_ids
from tests.support import sort_rows, read_input_records, collect_records, collect_tuples
from tillwatch.llm import expected_sql, queries
from tillwatch.llm.tables import read_table
from tillwatch.sources.inputs import input_path
from tillwatch.sources.scratch import materialize

CASES = {
    queries.texts_without_boilerplate: expected_sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.near_duplicate_components: expected_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_passages: expected_sql.REPEATED_PASSAGES,
}


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_input_records(data_dir, table)}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(CASES[query]).to_arrow_table().sort_by("doc_id")
    actual = query(spark, sample_dir).toArrow().sort_by("doc_id")
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pylist() == expected.to_pylist()
    )


def test_repeated_bytes_match_brute_force(spark, small_dir):
    bytes_by_id = {
        doc_id: text.encode()
        for doc_id, text in column_by_id(small_dir, "documents", "text").items()
    }
    expected = []
    for doc_id, duplicate_positions in find_duplicate_positions(
        bytes_by_id, 50
    ).items():
        retained_bytes = bytes(
            byte
            for i, byte in enumerate(bytes_by_id[doc_id])
            if i not in duplicate_positions
        )
        counts = (
            len(bytes_by_id[doc_id]),
            len(duplicate_positions),
            len(positions_to_spans(duplicate_positions)),
        )
        expected.append((doc_id, *counts, sha256(retained_bytes).hexdigest()))
    assert collect_tuples(queries.repeated_bytes(spark, small_dir)) == expected


def test_token_digests_match_tiktoken(spark, small_dir):
    expected = []
    for doc_id, text in column_by_id(small_dir, "documents", "text").items():
        token_ids = both_tokenizers()[1].encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_tuples(queries.token_round_trip(spark, small_dir)) == sort_rows(
        expected
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    rows = sorted(
        read_input_records(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vec_ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = vec_ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(vec_ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    actual = collect_tuples(
        queries.embedding_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query, guess, table, truth",
    [
        (queries.document_languages, "lang_pred", "documents", "lang"),
        (queries.document_quality, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy_is_at_least_97_percent(
    spark, sample_dir, query, guess, table, truth
):
    labels = column_by_id(sample_dir, table, truth)
    rows = collect_records(query(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row[guess] == labels[row["doc_id"]] for row in held_out_rows]) >= 0.97
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    edge_case_rows = [
        (-1, None, "en", "src0", None),
        (-2, "12 34", None, None, 5),
        (None,) * 5,
    ]
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame(edge_case_rows, docs.schema))
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        rows = collect_records(docs)
        assert docs.dtypes == input_dtypes and all(
            row["n_chars"] == len(row["text"]) for row in rows
        )
        stage_outputs.append({row["doc_id"]: row["text"] for row in rows})
    language_filtered, without_boilerplate, deduplicated, decontaminated = stage_outputs

    assert min(language_filtered) == 0 and len(language_filtered) >= 990
    assert any(
        len(text) < len(language_filtered[doc_id])
        for doc_id, text in without_boilerplate.items()
    )
    assert set(deduplicated) == {
        component
        for _, _, component, _ in jaccard_groups(without_boilerplate, 5, "0.8")
    }
    benchmark_items = [
        " ".join(row["text"].split())
        for row in read_input_records(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in " ".join(text.split()) for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and contaminated_ids.isdisjoint(decontaminated)
        and len(decontaminated) >= len(deduplicated) - len(contaminated_ids) - 2
    )

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert collect_tuples(tokens_df, "doc_id", "decoded_sha256") == [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in sorted(decontaminated.items())
    ]
