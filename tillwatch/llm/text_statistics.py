"""Language-agnostic document statistics to separate prose from lists, all-caps text and spam."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.arrays import (
    Batches,
    flatten_bytes,
    list_sums,
    parent_indices,
    run_offsets,
    split_batches_by_size,
    window_hashes,
)
from tillwatch.llm.tables import valid_utf8_text
from tillwatch.llm.words import Words
from tillwatch.sources.shipping import ship_package

STATISTICS = (
    "n_words",
    "words_per_line",
    "mean_word_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
)

_LETTER, _UPPER_CASE, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)

# Unicode classifies these as punctuation, but they are rare in prose, so count them as symbols.
_SYMBOL_LIKE = "#%&*@\\/_{}[]"
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` for each row; all are 0 for null or blank text."""

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _compute_batch_statistics(batch["text"])
            )

    ship_package(docs.sparkSession)
    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in STATISTICS)])
    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        process_batches, schema
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER_CASE if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return (
        _PUNCTUATION
        if category[0] == "P" and character not in _SYMBOL_LIKE
        else _SYMBOL
    )


def _compute_batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    codes = words.codes.astype(np.int64)
    row_idx = parent_indices(words.offsets)
    char_classes, offsets = words.spellings(_classify_character)
    lengths = np.diff(offsets)
    counts = (
        np.bincount(
            parent_indices(offsets) * 5 + char_classes, minlength=5 * len(lengths)
        )
        .reshape(-1, 5)
        .T
    )

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return list_sums(vocab_values.astype(np.float64)[codes], words.offsets)

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, minlength=len(texts))

    data, byte_offsets = flatten_bytes(texts)
    n_lines = 1 + np.diff(
        np.searchsorted(np.flatnonzero(data == ord("\n")), byte_offsets)
    )
    n_words = np.diff(words.offsets).astype(np.float64)
    n_characters = sum_per_text(lengths)
    per_word = 1 / np.maximum(n_words, 1)
    per_character = 1 / np.maximum(n_characters, 1)

    word_rows, frequencies = _value_counts_by_row(row_idx, codes)
    top_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(top_frequency, word_rows, frequencies)
    is_same_row = row_idx[2:] == row_idx[:-2]
    trigrams = (window_hashes(words.hashes(), 3)[is_same_row] >> 32).view(np.int64)
    trigram_rows, trigram_counts = _value_counts_by_row(
        row_idx[2:][is_same_row], trigrams
    )
    is_doubled = (row_idx[1:] == row_idx[:-1]) & (codes[1:] == codes[:-1])
    return {
        "n_words": n_words,
        "words_per_line": n_words / n_lines,
        "mean_word_length": n_characters * per_word,
        "upper_case_share": sum_per_text(counts[_UPPER_CASE]) * per_character,
        "digit_share": sum_per_text(counts[_DIGIT]) * per_character,
        "punctuation_share": sum_per_text(counts[_PUNCTUATION]) * per_character,
        "symbol_share": sum_per_text(counts[_SYMBOL]) * per_character,
        "short_word_share": sum_per_text(lengths <= _SHORT_WORD_LENGTH) * per_word,
        "letterless_word_share": sum_per_text(
            counts[_LETTER] + counts[_UPPER_CASE] == 0
        )
        * per_word,
        "doubled_word_share": count_per_text(row_idx[1:][is_doubled]) * per_word,
        "distinct_word_share": count_per_text(word_rows) * per_word,
        "top_word_share": top_frequency * per_word,
        "repeated_trigram_share": count_per_text(trigram_rows, trigram_counts - 1)
        * per_word,
    }


def _value_counts_by_row(
    row_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and count of each distinct (row, 32-bit value) pair."""
    keys = np.sort(row_idx << 32 | values)
    runs = run_offsets(keys)
    return keys[runs[:-1]] >> 32, np.diff(runs)
