import numpy as np

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_tuples
from tillwatch.llm.neighbours import SearchConfig, find_nearest_neighbours
from tillwatch.llm.stable_hashing import StableHashes
from tillwatch.llm.tables import SCHEMAS
from tillwatch.sources.inputs import create_local_dataframe


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["embeddings"])
    )


def test_recall_stays_high_with_unequal_norms_and_a_dense_cluster(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(500, 16)) * 0.01 * rng.integers(
        2, size=(500, 1)
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = collect_tuples(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.where("vec_id % 5 = 0"),
            10,
            SearchConfig(slice_vectors=64),
        )
    )

    scores = sum(np.outer(column, column) for column in vectors.T)
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 5)
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:10]
    }
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [rank for _, rank, _, _ in actual] == list(range(1, 11)) * 300


def test_small_input_returns_all_valid_vectors_and_excludes_invalid_ones(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert collect_tuples(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.where("vec_id NOT IN (2, 3)"), 20
        )
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (4, 1, 1, -1.0),
        (4, 2, 2, -2.0),
        (4, 3, 3, -2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = find_nearest_neighbours(
        create_embeddings_df(spark, []), create_embeddings_df(spark, [(1, [1.0])])
    )
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_probes_query_bucket_first_then_adjacent_buckets_by_boundary_distance():
    query = np.array([[0.6, 0.8]])
    hashes = StableHashes(
        1.0, np.eye(3)[:2, None], np.zeros((2, 1)), np.array([[10], [1]])
    )
    assert hashes.buckets(query).tolist() == [[0]]
    assert hashes.probes(query, 6).tolist() == [[0, 1, 10, 11, -10, -9]]
