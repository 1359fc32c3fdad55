"""Find the occurrences of keys that appear more than once in a corpus.

Most keys are unique, so most of the text needs no further processing. There can be a key for every
few bytes, so keys are shuffled as packed arrays, with one row per bucket and mapper rather than one
row per key.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import Batches, run_offsets, mix64, stable_argsort
from tillwatch.llm.spans import SPANS_TYPE, Spans
from tillwatch.llm.steps import get_shuffle_partitions, stored_step

# For each batch: the row ids, the spans within those rows, and each span's 64-bit key.
KeyedSpans = Iterator[tuple[np.ndarray, Spans, np.ndarray]]

# Number of occurrences sorted at a time by a mapper, and on average per bucket.
_OCCURRENCES_PER_BATCH = 2**19

# The tag (32 bits of the hashed key) is zeroed once no longer needed, since it is incompressible.
_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<u4"), ("start", "<i4"), ("length", "<i4"), ("id", "<i8")]
)
_PACKET_SCHEMA = "bucket bigint, places binary"


@stored_step
def spans_with_shared_keys(
    rows: DataFrame,
    id_column: str,
    keyed: Callable[[Batches], KeyedSpans],
    expected_keys: int,
) -> DataFrame:
    """Return, per row id, the merged ``spans`` that share a key with another span in any row.

    There are no false negatives. The false positive rate is about 1 in 8000, because only 32 bits
    of a key are compared within a bucket. Each mapper resolves its local duplicates and forwards
    one occurrence per key, so a hot key cannot skew its bucket.
    """
    num_buckets = max(
        get_shuffle_partitions(rows), expected_keys // _OCCURRENCES_PER_BATCH + 1
    )

    def emit_packets(batches: Batches) -> Batches:
        for keys, occurrences in _batch_occurrences(keyed(batches)):
            order = np.argsort(keys)
            runs = run_offsets(keys[order])
            distinct_indices = np.sort(order[runs[:-1]])
            yield _encode_packets(
                occurrences[distinct_indices], keys[distinct_indices] % num_buckets
            )
            local_duplicates = occurrences[_duplicate_indices(order, runs)]
            local_duplicates["tag"] = 0
            yield _encode_packets(
                local_duplicates,
                num_buckets + _bucket_by_id(local_duplicates, num_buckets),
            )

    def find_duplicates(packets: pa.Table) -> pa.Table:
        occurrences = _unpacked(packets)
        if packets["bucket"][0].as_py() < num_buckets:
            order = stable_argsort(occurrences["tag"])
            occurrences = occurrences[
                _duplicate_indices(order, run_offsets(occurrences["tag"][order]))
            ]
            occurrences["tag"] = 0
        return pa.table(
            _encode_packets(occurrences, _bucket_by_id(occurrences, num_buckets))
        )

    # Sort so that a retried task resolves and forwards the same occurrences.
    emitted = rows.sortWithinPartitions(id_column).mapInArrow(
        emit_packets, _PACKET_SCHEMA
    )
    duplicates = emitted.groupBy("bucket").applyInArrow(find_duplicates, _PACKET_SCHEMA)
    spans = duplicates.groupBy("bucket").applyInArrow(
        _spans_by_id, f"id bigint, spans {SPANS_TYPE}"
    )
    return spans.toDF(id_column, "spans")


def _batch_occurrences(keyed: KeyedSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    key_buffer, occurrence_buffer = [], []
    for ids, spans, keys in keyed:
        keys = mix64(keys)
        occurrences = np.empty(len(keys), _OCCURRENCE_DTYPE)
        occurrences["tag"], occurrences["id"] = keys >> 32, ids[spans.row]
        occurrences["start"], occurrences["length"] = spans.start, spans.length
        key_buffer.append(keys)
        occurrence_buffer.append(occurrences)
        if sum(map(len, key_buffer)) >= _OCCURRENCES_PER_BATCH:
            yield np.concatenate(key_buffer), np.concatenate(occurrence_buffer)
            key_buffer, occurrence_buffer = [], []
    if key_buffer:
        yield np.concatenate(key_buffer), np.concatenate(occurrence_buffer)


def _duplicate_indices(order: np.ndarray, runs: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(runs)
    return np.sort(order[np.repeat(run_lengths > 1, run_lengths)])


def _bucket_by_id(occurrences: np.ndarray, num_buckets: int) -> np.ndarray:
    return mix64(occurrences["id"].astype(np.uint64)) % num_buckets


def _encode_packets(occurrences: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack each bucket's occurrences by byte plane so high bytes compress well in the shuffle."""
    order = stable_argsort(bucket_ids)
    bucket_ids = bucket_ids[order].astype(np.int64)
    offsets = run_offsets(bucket_ids)
    rows = (
        occurrences.take(order).view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    )
    planes = pa.array(
        [rows[a:b].T.tobytes() for a, b in pairwise(offsets)], pa.binary()
    )
    return pa.record_batch({"bucket": bucket_ids[offsets[:-1]], "places": planes})


def _unpacked(packets: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(packet, np.uint8).reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        for packet in packets["places"].to_pylist()
    ]
    return np.hstack(planes).T.ravel().view(_OCCURRENCE_DTYPE)


def _spans_by_id(packets: pa.Table) -> pa.Table:
    occurrences = _unpacked(packets)
    ids, row = np.unique(occurrences["id"], return_inverse=True)
    spans = Spans(
        row, occurrences["start"], occurrences["start"] + occurrences["length"]
    ).merged()
    return pa.table({"id": ids, "spans": spans.column(len(ids))})
