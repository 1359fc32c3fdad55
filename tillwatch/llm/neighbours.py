"""Approximate maximum inner product search using multi-probe locality-sensitive hashing (LSH).

Each vector is assigned to one bucket per hash table, and each query probes its most promising
buckets. One shuffle co-locates them for exact scoring, and a second merges each query's candidates.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)

from tillwatch.llm.arrays import (
    Batches,
    flatten_lists,
    to_list_column,
    matrix_to_list_array,
    parent_indices,
    ranges,
    run_offsets,
)
from tillwatch.llm.stable_hashing import StableHashes
from tillwatch.llm.steps import stored_step
from tillwatch.llm.tables import deduplicate_by_key
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import top_rows
from tillwatch.sources.scratch import materialize, materialize_measured

_MAX_HASHES = 32
_ROWS_PER_BATCH = 256

_HITS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the LSH search.

    Hash functions are fitted on ``sample_vectors`` vectors. The search uses the fewest probes, up
    to ``max_probes``, that reach the target ``recall`` on ``sample_queries`` queries, measured
    against a brute-force search. Buckets are scanned in slices of about ``slice_vectors``
    vectors.
    """

    tables: int = 4
    recall: float = 0.95
    max_probes: int = 256
    sample_vectors: int = 4096
    sample_queries: int = 128
    slice_vectors: int = 1024


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties are broken by ascending id.

    Vectors that are null, zero or have a null or non-finite component are excluded, and shorter
    ones are zero-padded. Rows with a null id are dropped, duplicate ids are deduplicated by keeping
    the maximum vector, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    return _neighbours(_clean_vectors(vectors), _clean_vectors(queries), k, search)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = vectors.where(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(
        valid.select("vec_id", "embedding"), "vec_id", "embedding"
    )


@stored_step
def _neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, search: SearchConfig
) -> DataFrame:
    # Only the first k + 1 identical vectors can appear in a result (one may be the query itself).
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors, metrics = materialize_measured(
        top_rows(vectors, ["embedding"], ["vec_id"], k + 1).drop("position"),
        count=F.count("*"),
        width=F.max(F.size("embedding")),
        max_norm=sqrt(F.max(squared_norm)),
    )
    hits = vectors.sparkSession.createDataFrame([], _HITS_SCHEMA)
    if (
        metrics["count"]
        and (query_sample := _sample_vectors(queries, search.sample_queries)).num_rows
    ):
        hashes, probes = _tune_lsh(vectors, query_sample, k, search, **metrics)
        scan = partial(
            _scan_buckets, vectors, k=k, width=metrics["width"], search=search
        )
        hits = materialize(scan(queries, hashes, probes))
        # Queries with fewer than k hits fall back to a full scan: zero hashes give a single bucket.
        hits = hits.where(F.size("vec_ids") == k)
        fallback_queries = materialize(
            queries.join(hits, col("vec_id") == col("query_id"), "anti")
        )
        if not fallback_queries.isEmpty():
            hits = hits.unionByName(scan(fallback_queries, hashes.first(0), 1))
    ranked = hits.select(
        "query_id", "scores", posexplode("vec_ids").alias("place", "vec_id")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id")).limit(size).toArrow()


def _tune_lsh(
    vectors: DataFrame,
    query_sample: pa.Table,
    k: int,
    search: SearchConfig,
    count: int,
    width: int,
    max_norm: float,
) -> tuple[StableHashes, int]:
    """Choose the hash functions and the number of probes.

    Hashes are added until the mean probed bucket size drops to a few times sqrt(count), or the
    target recall can no longer be met.
    """
    sample = _embedding_matrix(_sample_vectors(vectors, search.sample_vectors), width)
    family = StableHashes.draw(sample, max_norm, search.tables, _MAX_HASHES)
    ground_truth = _find_exact_neighbours(vectors, query_sample, k, width)
    neighbours = _embedding_matrix(ground_truth, width)
    queries = _embedding_matrix(query_sample, width)
    query_mask = (
        ground_truth["query_id"].to_numpy()
        == query_sample["vec_id"].to_numpy()[:, None]
    )

    best_params = family.first(0), 1
    for hashes in map(
        family.first, range(1, _MAX_HASHES + 1) if ground_truth.num_rows else ()
    ):
        probes = hashes.probes(queries, search.max_probes)
        is_hit = (
            hashes.buckets(neighbours)[:, :, None]
            == probes[query_mask.argmax(axis=0), None]
        )
        recall = np.logical_or.accumulate(is_hit.any(axis=1), axis=1).mean(axis=0)
        if recall[-1] < search.recall:
            break
        num_probes = 1 + int(np.argmax(recall >= search.recall))
        best_params = hashes, num_probes
        sample_buckets = np.sort(hashes.buckets(sample), axis=None)
        probed = probes[:, :num_probes]
        sizes = np.searchsorted(sample_buckets, probed, "right") - np.searchsorted(
            sample_buckets, probed
        )
        if sizes.mean() * count / len(sample) <= 4 * np.sqrt(count):
            break
    return best_params


def _find_exact_neighbours(
    vectors: DataFrame, query_sample: pa.Table, k: int, width: int
) -> pa.Table:
    """Return the embeddings of each sampled query's top ``k``, found in one brute-force pass."""

    def score_partition(batches: Batches) -> Batches:
        queries = query_sample["vec_id"].to_numpy(), _embedding_matrix(
            query_sample, width
        )
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in _slice_batches(batches, 8 * _ROWS_PER_BATCH):
            scored = _score_candidates(
                *queries, batch["vec_id"].to_numpy(), _embedding_matrix(batch, width), k
            )
            top_k = _select_top_k(*map(np.concatenate, zip(top_k, scored)), k)
        yield _hits_to_batch(*top_k)

    hits = _merge_hits(vectors.mapInArrow(score_partition, _HITS_SCHEMA), k)
    pairs = hits.select("query_id", explode("vec_ids").alias("vec_id"))
    return vectors.join(broadcast(pairs), "vec_id").toArrow()


def _scan_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    hashes: StableHashes,
    probes: int,
    k: int,
    width: int,
    search: SearchConfig,
) -> DataFrame:
    """Return each query's top hits from the buckets it probes.

    To limit skew, oversized buckets are salted into slices and probes are replicated to each slice.
    """

    def assign_buckets(df: DataFrame, bucket_fn) -> DataFrame:
        def with_buckets(batches: Batches) -> Batches:
            for batch in _slice_batches(batches, _ROWS_PER_BATCH):
                yield batch.append_column(
                    "bucket",
                    matrix_to_list_array(bucket_fn(_embedding_matrix(batch, width))),
                )

        schema = df.withColumn("bucket", lit(None).cast("array<bigint>")).schema
        return df.mapInArrow(with_buckets, schema).withColumn(
            "bucket", explode("bucket")
        )

    index = assign_buckets(vectors, hashes.buckets)
    sizes = index.groupBy("bucket").agg(
        ceil(F.count("*") / search.slice_vectors).alias("slices")
    )
    skewed_buckets = materialize(sizes.where("slices > 1"))
    num_slices = coalesce("slices", lit(1))
    index = lookup_join(index, skewed_buckets, ["bucket"], "left").withColumns(
        {"slice": pmod(xxhash64("vec_id"), num_slices), "is_query": lit(0)}
    )
    query_probes = assign_buckets(queries, partial(hashes.probes, count=probes))
    query_probes = lookup_join(query_probes, skewed_buckets, ["bucket"], "left").select(
        "*",
        explode(sequence(lit(0), num_slices - 1)).alias("slice"),
        lit(1).alias("is_query"),
    )
    colocated = (
        index.unionByName(query_probes).drop("slices").repartition("bucket", "slice")
    )
    colocated = colocated.sortWithinPartitions("bucket", "slice", "is_query")
    return _merge_hits(
        colocated.mapInArrow(partial(_score_slices, k, width), _HITS_SCHEMA), k
    )


def _score_slices(k: int, width: int, batches: Batches) -> Batches:
    """Buffer one slice's vectors, which sort first, and score its queries as a stream."""
    current_slice, buffered = None, []
    for batch in _slice_batches(batches, 4 * _ROWS_PER_BATCH):
        ids = batch["vec_id"].to_numpy()
        embeddings = _embedding_matrix(batch, width)
        hits = []
        bucket, slice_id, is_query = (
            batch[c].to_numpy() for c in ("bucket", "slice", "is_query")
        )
        for start, stop in pairwise(run_offsets(bucket, slice_id, is_query)):
            if current_slice != (bucket[start], slice_id[start]):
                current_slice = (bucket[start], slice_id[start])
                buffered = []
            rows = ids[start:stop], embeddings[start:stop]
            if not is_query[start]:
                buffered.append(rows)
            elif buffered:
                hits.append(
                    _score_candidates(*rows, *map(np.concatenate, zip(*buffered)), k)
                )
        if hits:
            yield _hits_to_batch(*_select_top_k(*map(np.concatenate, zip(*hits)), k))


def _score_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query id, vector id and score arrays that include each query's top ``k``.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates.
    Their scores are recomputed in a fixed summation order, making scores and ties deterministic.
    """
    approx_scores = np.where(
        query_ids[:, None] == vec_ids, -np.inf, queries @ vectors.T
    )
    tolerance = (
        1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    kth = max(len(vec_ids) - k, 0)
    row, column = np.nonzero(
        approx_scores > (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
    )
    scores = np.zeros(len(row))
    for left, right in zip(
        np.ascontiguousarray(queries.T), np.ascontiguousarray(vectors.T)
    ):
        scores += left[row] * right[column]
    return [query_ids[row], vec_ids[column], scores]


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return each query's top ``k`` distinct hits in rank order."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return [query_ids[order], vec_ids[order], scores[order]]


def _hits_to_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(query_ids)
    columns = [
        query_ids[offsets[:-1]],
        to_list_column(vec_ids, offsets),
        to_list_column(scores, offsets),
    ]
    return pa.record_batch(columns, ["query_id", "vec_ids", "scores"])


def _merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge partial hit lists into one row per query, streaming them to bound memory use."""

    def merge_partition(batches: Batches) -> Batches:
        pending = []
        for batch in _slice_batches(batches, 16 * _ROWS_PER_BATCH):
            (vec_ids, offsets), (scores, _) = flatten_lists(
                batch["vec_ids"]
            ), flatten_lists(batch["scores"])
            query_ids = batch["query_id"].to_numpy()[parent_indices(offsets)]
            parts = [*pending, (query_ids, vec_ids.to_numpy(), scores.to_numpy())]
            top_k = _select_top_k(*map(np.concatenate, zip(*parts)), k)
            is_last_query = top_k[0] == query_ids[-1]
            yield _hits_to_batch(*(column[~is_last_query] for column in top_k))
            pending = [[column[is_last_query] for column in top_k]]
        yield from (_hits_to_batch(*top_k) for top_k in pending)

    return (
        hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _HITS_SCHEMA)
    )


def _slice_batches(batches: Batches, max_rows: int) -> Batches:
    return (
        batch.slice(n, max_rows)
        for batch in batches
        for n in range(0, batch.num_rows, max_rows)
    )


def _embedding_matrix(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padded or truncated to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = flatten_lists(rows["embedding"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix[:, :width]
