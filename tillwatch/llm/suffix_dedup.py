"""Byte-level substring deduplication across documents using a suffix array.

Ranking every suffix of a corpus would shuffle dozens of bytes per byte of text. Two optimisations
reduce the text to index without missing any matches: windows with a unique minimiser are filtered
out, and byte-identical pieces are deduplicated.

Larger corpora contain more repetition, which makes both less effective. The remaining text is
therefore processed in multiple passes, each using about as much disk as the corpus itself. Windows
are assigned to passes by content alone, so identical windows are always in the same pass.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    substring,
    transform,
    zeroifnull,
)

from tillwatch.functions.columns import make_struct
from tillwatch.llm.arrays import (
    Batches,
    to_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
    split_batches_by_size,
)
from tillwatch.llm.prefix_doubling import windows_seen_earlier
from tillwatch.llm.shared_keys import KeyedSpans, spans_with_shared_keys
from tillwatch.llm.spans import SPANS_TYPE, Spans, total_length
from tillwatch.llm.steps import stored_step, join_document_results
from tillwatch.llm.tables import deduplicate_by_key, text_bytes
from tillwatch.llm.windows import (
    PIECE_SCHEMA,
    find_duplicate_spans,
    deduplicate_pieces,
    minimiser_runs,
    build_piece_batch,
    votes,
    votes_by_document,
)
from tillwatch.operators.joins import union_all
from tillwatch.sources.scratch import materialize_measured

_MAX_PIECE_WINDOWS = 4096

# Windows are hash-partitioned by content, and each pass processes whole partitions.
_NUM_PARTITIONS = 2**10

# Estimated shuffle and table bytes per window stored in a piece and per byte in the suffix array.
_DISK_PER_WINDOW, _DISK_PER_INDEXED_BYTE = 5, 12

# Minimum disk budget per pass; smaller passes are not worth the job overhead.
_MIN_PASS_BYTES = 2**29


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Substrings never cross document boundaries and are matched against the original input, not the
    deduplicated text. Repeats within a single document are kept. Returns ``doc_id``, ``n_bytes``,
    the maximal ``removed`` spans, and the ``kept`` bytes, which are binary because a removal may
    split a multi-byte character.

    Null text is treated as empty. Rows with a null ID are dropped, duplicate IDs keep the greatest
    text, and other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = deduplicate_by_key(docs.select("doc_id", text_bytes()))
    with_votes = join_document_results(
        texts, _votes_on_windows(texts, min_length), "left"
    )
    schema = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    return with_votes.mapInArrow(partial(_remove_duplicate_spans, min_length), schema)


@stored_step
def _votes_on_windows(texts: DataFrame, window: int) -> DataFrame:
    num_windows = _sum_column(texts, _window_count(window))
    candidates = _find_candidate_spans(
        texts.withColumn("part", lit(0)), "doc_id", window, num_windows
    )
    passages = _passages(texts, candidates, window)
    disk_budget = max(num_windows, _MIN_PASS_BYTES)
    passes = (
        _DISK_PER_WINDOW * _sum_column(candidates, total_length("spans")) // disk_budget
        + 1
    )
    corrections = [
        _corrections(passages, window, i, passes, disk_budget) for i in range(passes)
    ]
    return votes_by_document(candidates, *corrections)


@stored_step
def _passages(texts: DataFrame, suspects: DataFrame, window: int) -> DataFrame:
    """Extract the ``doc_id``, ``start`` and ``text`` of each span of candidate windows."""
    schema = "doc_id bigint, start int, text binary"
    return join_document_results(texts, suspects).mapInArrow(
        partial(_extract_passages, window), schema
    )


@stored_step
def _corrections(
    passages: DataFrame, window: int, number: int, passes: int, room: int
) -> DataFrame:
    """Compute the votes for one pass, using suffix arrays sized to ``room`` bytes of disk."""
    pieces = _distinct_pieces(passages, window, number, passes)
    fragments = pieces.select(
        "doc_id", "starts", "part", inline("fragments")
    ).withColumn("starts", transform("starts", lambda base: base + col("start")))
    num_shards = (
        _DISK_PER_INDEXED_BYTE * _sum_column(fragments, F.length("text")) // room + 1
    )
    vote_dfs = [votes(pieces, array(make_struct(start=0, stop=col("windows"))), -1)]
    for shard_idx in range(num_shards):
        shard = fragments.where(floor(col("part") / passes) % num_shards == shard_idx)
        duplicates = windows_seen_earlier(
            shard.select("text", "doc_id", "starts"), window
        )
        vote_dfs.append(votes(duplicates, col("spans"), 1))
    return union_all(vote_dfs)


@stored_step
def _distinct_pieces(
    passages: DataFrame, window: int, number: int, passes: int
) -> DataFrame:
    """Return one pass's distinct pieces, with the ``fragments`` that may occur in other pieces."""
    raw_pieces = passages.mapInArrow(
        partial(_split_into_pieces, window, number, passes), f"{PIECE_SCHEMA}, part int"
    )
    pieces, metrics = materialize_measured(
        deduplicate_pieces(raw_pieces).withColumn(
            "piece", monotonically_increasing_id()
        ),
        windows=zeroifnull(F.sum(_window_count(window))),
    )
    candidates = _find_candidate_spans(pieces, "piece", window, metrics["windows"])

    def extract_fragment(span: Column) -> Column:
        length = span.stop - span.start + (window - 1)
        return make_struct(
            start=span.start, text=substring("text", span.start + 1, length)
        )

    return pieces.join(candidates.hint("shuffle_hash"), "piece", "left").select(
        "doc_id",
        "starts",
        "part",
        _window_count(window).alias("windows"),
        transform("spans", extract_fragment).alias("fragments"),
    )


def _window_count(window: int) -> Column:
    return greatest(F.length("text") - (window - 1), lit(0))


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.select(F.sum(column)).first()[0] or 0


def _minimiser_length(window: int) -> int:
    """Return a length in bytes that keeps chance matches rare but is shared by many windows."""
    return max(1, window * 16 // 25)


def _find_candidate_spans(
    texts: DataFrame, id_column: str, window: int, num_windows: int
) -> DataFrame:
    """Find spans of windows whose minimiser occurs more than once within the same ``part``."""

    def compute_minimisers(batches: Batches) -> KeyedSpans:
        for batch in split_batches_by_size(batches):
            runs, keys = minimiser_runs(
                *flatten_bytes(batch["text"]), window, _minimiser_length(window)
            )
            partition_ids = batch["part"].to_numpy().astype(np.uint64)
            yield batch[id_column].to_numpy(), runs, keys + partition_ids[runs.row]

    expected_runs = 2 * num_windows // (window - _minimiser_length(window) + 2)
    texts = texts.select(id_column, "part", "text")
    return spans_with_shared_keys(texts, id_column, compute_minimisers, expected_runs)


def _extract_passages(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        candidates = Spans.of(batch["spans"]).extended(window - 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(candidates.row),
                "start": candidates.start,
                "text": pa.array(
                    candidates.cut_from(*flatten_bytes(batch["text"])), pa.binary()
                ),
            }
        )


def _split_into_pieces(
    window: int, number: int, passes: int, batches: Batches
) -> Batches:
    """Emit one pass's pieces: runs of windows that share a short minimiser, their partition key.

    Boundaries are content-defined, so duplicate text is split identically. A short minimiser is
    shared by many windows, which keeps the overlap between pieces small.
    """
    for batch in split_batches_by_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        runs, keys = minimiser_runs(data, offsets, window, max(1, window // 6))
        partition_ids = (mix64(keys) % _NUM_PARTITIONS).astype(np.int32)
        run_idx = np.flatnonzero(partition_ids % passes == number)
        chunks = Spans(run_idx, runs.start[run_idx], runs.stop[run_idx]).split(
            _MAX_PIECE_WINDOWS
        )
        pieces = Spans(runs.row[chunks.row], chunks.start, chunks.stop).extended(
            window - 1
        )
        yield build_piece_batch(
            pieces.cut_from(data, offsets),
            batch["doc_id"].to_numpy()[pieces.row],
            batch["start"].to_numpy()[pieces.row] + pieces.start,
            part=partition_ids[chunks.row],
        )


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        removed = find_duplicate_spans(batch["votes"], window)
        output_lengths = np.diff(offsets) - removed.totals(batch.num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": removed.column(batch.num_rows),
                "kept": to_binary_column(
                    data[~removed.mask(offsets)], lengths_to_offsets(output_lengths)
                ),
            }
        )
