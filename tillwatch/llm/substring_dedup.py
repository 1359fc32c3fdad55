"""Word-level substring deduplication across documents using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string, a super-k-mer, and shuffled
to that minimiser's bucket. This co-locates identical windows, so a sort finds exactly which
document contains each one first. Super-k-mers with a unique minimiser are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tillwatch.llm.arrays import (
    Batches,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_batches_by_size,
    rebatch_by_group,
)
from tillwatch.llm.shared_keys import KeyedSpans, spans_with_shared_keys
from tillwatch.llm.spans import SPANS_TYPE, Spans
from tillwatch.llm.steps import (
    stored_step,
    join_document_results,
    with_salted_aggregates,
)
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
from tillwatch.llm.words import Words
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize, materialize_with_count

_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_bucket: int = 2048
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the deduplicated text, and repeats within a single document are
    kept. Returns ``doc_id``, ``n_words``, the maximal ``removed`` word spans, and ``text``, the
    remaining words joined by single spaces. Buckets with more than ``max_bucket`` distinct
    super-k-mers are exploded into individual windows, which does not affect the result.

    Null text is treated as empty. Rows with a null ID are dropped, duplicate IDs keep the greatest
    text, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = deduplicate_by_key(docs.select("doc_id", text_bytes()))
    with_votes = join_document_results(
        texts, _votes_on_windows(texts, window, max_bucket), "left"
    )
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, text binary"
    deduplicated = with_votes.mapInArrow(
        partial(_remove_duplicate_spans, window), schema
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


@stored_step
def _votes_on_windows(texts: DataFrame, window: int, max_bucket: int) -> DataFrame:
    def compute_minimisers(batches: Batches) -> KeyedSpans:
        for batch in split_batches_by_size(batches):
            yield batch["doc_id"].to_numpy(), *_word_minimiser_runs(
                Words.of(batch["text"]), window
            )

    estimated_words = (
        texts.select(F.sum(length("text"))).first()[0] or 0
    ) // _TYPICAL_WORD_BYTES
    expected_runs = 2 * estimated_words // (window - _minimiser_length(window) + 2)
    candidates = spans_with_shared_keys(
        texts, "doc_id", compute_minimisers, expected_runs
    )
    super_kmers = join_document_results(texts, candidates).mapInArrow(
        partial(_extract_super_kmers, window), f"{PIECE_SCHEMA}, bucket bigint"
    )
    pieces = materialize(deduplicate_pieces(super_kmers))

    corrections = []
    skewed_buckets, num_skewed = materialize_with_count(
        pieces.groupBy("bucket").count().where(col("count") > max_bucket)
    )
    if num_skewed:
        pieces = lookup_join(pieces, skewed_buckets, ["bucket"], "left")
        corrections.append(
            _compute_skewed_bucket_votes(pieces.where("count IS NOT NULL"), window)
        )
        pieces = pieces.where("count IS NULL").drop("count")

    buckets = pieces.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    first_occurrences = buckets.mapInArrow(
        partial(_find_first_occurrences, window),
        f"doc_id bigint, starts array<int>, spans {SPANS_TYPE}",
    )
    return votes_by_document(
        candidates, *corrections, votes(first_occurrences, col("spans"), -1)
    )


def _compute_skewed_bucket_votes(pieces: DataFrame, window: int) -> DataFrame:
    """Emit -1 votes for first occurrences in skewed buckets, partitioning by full window text."""
    windows = pieces.mapInArrow(
        partial(_explode_windows, window), "text binary, doc_id bigint, start int"
    )
    windows = with_salted_aggregates(
        materialize(windows), "text", "doc_id", first=(F.min, col("doc_id"))
    )
    first_occurrences = windows.where("doc_id = first")
    return first_occurrences.selectExpr(
        "doc_id", "start", "start + 1 AS stop", "-1 AS sign"
    )


def _minimiser_length(window: int) -> int:
    """Return a length in words that keeps chance matches rare but is shared by many windows."""
    return max(1, window // 4)


def _word_minimiser_runs(words: Words, window: int) -> tuple[Spans, np.ndarray]:
    return minimiser_runs(
        words.hashes(), words.offsets, window, _minimiser_length(window)
    )


def _extract_super_kmers(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        candidates = Spans.of(batch["spans"])
        words = Words.of(batch["text"]).under(candidates.extended(window - 1))
        runs, minimisers = _word_minimiser_runs(words, window)
        # Only periodic text has runs longer than the window, and its chunks are mostly duplicates.
        chunks = Spans(np.arange(len(minimisers)), runs.start, runs.stop).split(window)
        pieces = Spans(runs.row[chunks.row], chunks.start, chunks.stop)
        yield build_piece_batch(
            words.phrases(pieces.extended(window - 1)),
            batch["doc_id"].to_numpy()[candidates.row[pieces.row]],
            candidates.start[pieces.row] + pieces.start,
            bucket=minimisers[chunks.row].view(np.int64),
        )


def _window_spans(words: Words, window: int) -> Spans:
    counts = np.diff(words.offsets) - (window - 1)
    start = ranges(0, counts)
    return Spans(parent_indices(lengths_to_offsets(counts)), start, start + 1)


def _explode_windows(window: int, batches: Batches) -> Batches:
    """Emit one row per window occurrence, with its text, document ID and start position."""
    for batch in split_batches_by_size(batches, max_bytes=2**17):
        words = Words.of(batch["text"])
        windows = _window_spans(words, window)
        starts = batch["starts"].take(windows.row)
        window_idx = starts.value_parent_indices().to_numpy()
        yield pa.record_batch(
            {
                "text": pa.array(words.phrases(windows.extended(window - 1))).take(
                    window_idx
                ),
                "doc_id": batch["doc_id"].take(windows.row[window_idx]),
                "start": starts.flatten().to_numpy()
                + windows.start[window_idx].astype(np.int32),
            }
        )


def _find_first_occurrences(window: int, batches: Batches) -> Batches:
    """Sort the windows of complete buckets and keep those not found in an earlier document."""
    for batch, _ in rebatch_by_group(
        split_batches_by_size(batches, max_bytes=2**18), "bucket"
    ):
        words = Words.of(batch["text"])
        windows = _window_spans(words, window)
        starts = words.offsets[windows.row] + windows.start
        window_codes = sliding_window_view(words.codes, window)[starts]
        _, first_idx, inverse = np.unique(
            window_codes.view(f"V{window_codes.strides[0]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        doc_ids = batch["doc_id"].to_numpy()[windows.row]
        first_occurrences = windows.where(
            doc_ids == doc_ids[first_idx[inverse]]
        ).merged()
        spans = first_occurrences.column(batch.num_rows)
        yield batch.select(["doc_id", "starts"]).append_column("spans", spans)


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        removed = find_duplicate_spans(batch["votes"], window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "removed": removed.column(batch.num_rows),
                "text": words.where(~removed.mask(words.offsets)).joined(),
            }
        )
