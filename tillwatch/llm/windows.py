"""Shared helpers for the two passage deduplication jobs.

A *window* is a fixed number of consecutive symbols (bytes or words) in one text, identified by its
start position. Its *minimiser* is the smallest hash among its k-grams, so equal windows have equal
minimisers. A *piece* is the text covered by a run of consecutive windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, inline, lit, min_by, struct

from tillwatch.llm.arrays import (
    flatten_lists,
    to_list_column,
    run_offsets,
    stable_argsort,
    window_hashes,
    window_minima,
)
from tillwatch.llm.spans import Spans
from tillwatch.operators.joins import union_all

# A piece's text and the start position of each of its occurrences in the document.
PIECE_SCHEMA = "text binary, doc_id bigint, starts array<int>"

# Number of positions hashed at a time, so the data fits in the CPU cache for any text length.
_TILE_SIZE = 2**15


def minimiser_runs(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, kgram_size: int
) -> tuple[Spans, np.ndarray]:
    """Return each text's maximal runs of windows sharing a minimiser, and each run's minimiser."""
    run_starts = [np.empty(0, np.int64)]
    minimisers = [np.empty(0, np.uint64)]
    for start in range(0, len(symbols) - window_size + 1, _TILE_SIZE):
        hashes = window_hashes(
            symbols[start : start + _TILE_SIZE + window_size - 1], kgram_size
        )
        minima = window_minima(hashes, window_size - kgram_size + 1)
        tile_run_starts = run_offsets(minima)[:-1]
        run_starts.append(start + tile_run_starts)
        minimisers.append(minima[tile_run_starts])
    run_starts = np.concatenate(run_starts)
    minimisers = np.concatenate(minimisers)

    bounds = np.sort(
        np.concatenate([run_starts[run_offsets(minimisers)[:-1]], offsets])
    )
    bounds = bounds[run_offsets(bounds)[:-1]]
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    stop = np.minimum(bounds[1:], offsets[row + 1] - window_size + 1)
    runs = Spans(row, bounds[:-1] - offsets[row], stop - offsets[row])
    non_empty = runs.length > 0
    return (
        runs.where(non_empty),
        minimisers[np.searchsorted(run_starts, bounds[:-1][non_empty], "right") - 1],
    )


def build_piece_batch(
    texts: list[bytes],
    doc_ids: np.ndarray,
    starts: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch with one row per distinct text and document. Input must be in document order."""
    texts = pa.array(texts, pa.binary())
    codes = texts.dictionary_encode().indices.to_numpy()
    order = stable_argsort(codes)
    offsets = run_offsets(codes[order], doc_ids[order])
    first_indices = order[offsets[:-1]]
    columns = {
        "text": texts.take(first_indices),
        "doc_id": doc_ids[first_indices],
        "starts": to_list_column(starts[order].astype(np.int32), offsets),
    }
    return pa.record_batch(
        columns
        | {name: values[first_indices] for name, values in extra_columns.items()}
    )


def deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces by content, keeping the row with the smallest ``doc_id``.

    Duplicates are combined before the shuffle, and the result is not joined back to them: a piece
    is a duplicate in any document that is not listed for it here.
    """
    key_columns = [
        column for column in pieces.columns if column not in ("doc_id", "starts")
    ]
    return pieces.groupBy(*key_columns).agg(
        F.min("doc_id").alias("doc_id"), min_by("starts", "doc_id").alias("starts")
    )


def votes(pieces: DataFrame, spans: Column, sign: int) -> DataFrame:
    """Emit votes for (1) or against (-1) ``spans`` of the pieces' windows being duplicates."""
    occurrences = pieces.select("doc_id", "starts", inline(spans)).select(
        "doc_id", "start", "stop", explode("starts").alias("base")
    )
    return occurrences.selectExpr(
        "doc_id", "base + start AS start", "base + stop AS stop", f"{sign} AS sign"
    )


def votes_by_document(candidates: DataFrame, *corrections: DataFrame) -> DataFrame:
    """Collect ``votes`` per document. Candidate ``spans`` count as duplicates unless corrected."""
    default_votes = candidates.select("doc_id", inline("spans"), lit(1).alias("sign"))
    vote_list = collect_list(struct("start", "stop", "sign"))
    return (
        union_all([default_votes, *corrections])
        .groupBy("doc_id")
        .agg(vote_list.alias("votes"))
    )


def find_duplicate_spans(votes_column: pa.Array, window_size: int) -> Spans:
    """Return the maximal spans of symbols covered by windows that the votes mark as duplicates."""
    signs = flatten_lists(votes_column)[0].field("sign").to_numpy()
    return Spans.of(votes_column).merged(signs).extended(window_size - 1).merged()
