"""Tests for byte-level and passage-level deduplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_overlapping_texts, create_dirty_documents
from tests.llm.plain import positions_to_spans, find_duplicate_positions, split_words
from tests.support import collect_records
from tillwatch.llm.arrays import lengths_to_offsets, window_hashes
from tillwatch.llm.prefix_doubling import windows_seen_earlier
from tillwatch.llm.spans import Spans
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.windows import PIECE_SCHEMA, minimiser_runs
from tillwatch.sources.inputs import create_local_dataframe


def test_byte_dedup_matches_brute_force(spark):
    texts = generate_overlapping_texts(seed=1)
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    duplicate_positions = find_duplicate_positions(bytes_by_id, 50)
    assert collect_records(
        remove_repeated_bytes(create_dirty_documents(spark, texts)).orderBy("doc_id")
    ) == [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": positions_to_spans(duplicate_positions[doc_id]),
            "kept": bytes(
                byte
                for i, byte in enumerate(text)
                if i not in duplicate_positions[doc_id]
            ),
        }
        for doc_id, text in sorted(bytes_by_id.items())
    ]


def test_highly_duplicated_corpus_is_indexed_in_multiple_passes(spark, monkeypatch):
    rng, bytes_per_pass = np.random.default_rng(3), []
    sentences = ["".join(rng.choice(list("abcdefgh "), 70)) for _ in range(150)]
    texts = {doc_id: "".join(rng.choice(sentences, 8)) for doc_id in range(60)}

    def record_indexed_bytes(pieces, window):
        bytes_per_pass.append(sum(len(row["text"]) for row in collect_records(pieces)))
        return windows_seen_earlier(pieces, window)

    monkeypatch.setattr(
        "tillwatch.llm.suffix_dedup.windows_seen_earlier", record_indexed_bytes
    )
    monkeypatch.setattr("tillwatch.llm.suffix_dedup._MIN_PASS_BYTES", 250_000)
    monkeypatch.setattr("tillwatch.llm.suffix_dedup._DISK_PER_WINDOW", 12)
    monkeypatch.setattr("tillwatch.llm.suffix_dedup._DISK_PER_INDEXED_BYTE", 16)
    actual = collect_records(
        remove_repeated_bytes(create_dirty_documents(spark, texts))
    )
    duplicate_positions = find_duplicate_positions(
        {doc_id: text.encode() for doc_id, text in texts.items()}, 50
    )
    assert {row["doc_id"]: row["removed"] for row in actual} == {
        doc_id: positions_to_spans(positions)
        for doc_id, positions in duplicate_positions.items()
    }
    assert 0 < max(bytes_per_pass) < sum(bytes_per_pass) / 3


@pytest.mark.parametrize("window, block_positions", [(3, 2**19), (17, 500), (17, 1)])
def test_prefix_doubling_finds_windows_seen_in_earlier_documents(
    spark, monkeypatch, window, block_positions
):
    """Tiny blocks reproduce the many sort ranges and small packets of a large corpus."""
    monkeypatch.setattr(
        "tillwatch.llm.prefix_doubling._BLOCK_POSITIONS", block_positions
    )
    rng = np.random.default_rng(window)
    alphabet = np.array([0, 255], np.uint8)
    bytes_by_id = {
        doc_id: rng.choice(alphabet, rng.integers(400)).tobytes()
        for doc_id in range(20)
    }
    pieces_df = create_local_dataframe(
        spark,
        [(text, doc_id, [0]) for doc_id, text in bytes_by_id.items()],
        PIECE_SCHEMA,
    )
    actual = {doc_id: set() for doc_id in bytes_by_id}
    for row in collect_records(windows_seen_earlier(pieces_df.repartition(3), window)):
        for span in row["spans"]:
            actual[row["doc_id"]].update(
                range(span["start"], span["stop"] + window - 1)
            )
    assert actual == find_duplicate_positions(bytes_by_id, window) and any(
        actual.values()
    )


def test_passage_dedup_matches_brute_force_with_oversized_buckets(spark):
    texts = generate_overlapping_texts(seed=2)
    words_by_id = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    duplicate_positions = find_duplicate_positions(words_by_id, 50)
    deduplicated_df = remove_repeated_passages(
        create_dirty_documents(spark, texts), max_bucket=12
    )
    assert collect_records(deduplicated_df.orderBy("doc_id")) == [
        {
            "doc_id": doc_id,
            "n_words": len(words),
            "removed": positions_to_spans(duplicate_positions[doc_id]),
            "text": b" ".join(
                word
                for i, word in enumerate(words)
                if i not in duplicate_positions[doc_id]
            ).decode(),
        }
        for doc_id, words in sorted(words_by_id.items())
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "short", 4: "short"}])
def test_removes_nothing_from_texts_shorter_than_window(spark, remove, texts):
    rows = collect_records(remove(create_dirty_documents(spark, texts)))
    assert {row["doc_id"]: row["removed"] for row in rows} == {
        doc_id: [] for doc_id in texts
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=5), st.integers(1, 9)
)
def test_minimiser_runs_assign_each_window_its_minimum_hash(texts, ngram_size):
    window = 9
    symbols = np.array([symbol for text in texts for symbol in text], np.uint8)
    runs, keys = minimiser_runs(
        symbols, lengths_to_offsets([len(text) for text in texts]), window, ngram_size
    )
    actual = [
        (row, start, key)
        for row, run_start, run_stop, key in zip(runs.row, runs.start, runs.stop, keys)
        for start in range(run_start, run_stop)
    ]
    assert actual == [
        (
            row,
            start,
            window_hashes(
                np.array(text[start : start + window], np.uint8), ngram_size
            ).min(),
        )
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_signed_spans_merge_where_their_sum_is_positive():
    row, start, stop, signs = np.array(
        [[0, 0, 4, 1], [0, 4, 9, 1], [0, 2, 3, -1], [1, 9, 10, 1]]
    ).T
    merged = Spans(row, start, stop).merged(signs).column(3).to_pylist()
    assert merged == [
        positions_to_spans({0, 1, 3, 4, 5, 6, 7, 8}),
        positions_to_spans({9}),
        [],
    ]
