"""Split a batch of texts into words on ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
    ranges,
)
from tillwatch.llm.spans import Spans


@dataclass(frozen=True)
class Words:
    """A batch's words as a flat, ordered binary array, with ``offsets`` delimiting each text."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_ascii_case: bool = False) -> "Words":
        """Split a string or binary column into words. Non-ASCII bytes are treated as opaque."""
        texts = texts.cast(pa.binary()).view(pa.string())
        parts = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_ascii_case else texts
        )
        values, offsets = flatten_lists(parts)
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(values.view(pa.binary()), offsets).where(is_word)

    def where(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean mask, preserving text boundaries."""
        dropped = np.flatnonzero(~mask)
        values = self.values.filter(mask) if len(dropped) else self.values
        return Words(values, self.offsets - np.searchsorted(dropped, self.offsets))

    def under(self, spans: Spans) -> "Words":
        """Return the words in each span as a separate text."""
        indices = ranges(self.offsets[spans.row] + spans.start, spans.length)
        return Words(self.values.take(indices), lengths_to_offsets(spans.length))

    def phrases(self, spans: Spans) -> list[bytes]:
        """Join the words in each non-empty span with single spaces."""
        text = Words(self.values, self.offsets[[0, -1]]).joined()[0].as_py()
        bounds = self.offsets[spans.row] + [spans.start, spans.stop]
        bounds = flatten_bytes(self.values)[1][bounds] + bounds
        return [text[start : stop - 1] for start, stop in zip(*bounds.tolist())]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_column(self.values, self.offsets), pa.scalar(b" ")
        )

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in the batch's dictionary of distinct words."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def spellings(
        self, encode_char: Callable[[str], int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word as one integer per character. Words must be valid UTF-8."""
        vocabulary = self._encoded.dictionary.view(pa.string())
        data, _ = flatten_bytes(vocabulary)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        lookup = np.bincount(code_points)
        present = np.flatnonzero(lookup)
        lookup[present] = [encode_char(chr(code_point)) for code_point in present]
        return lookup[code_points], lengths_to_offsets(
            pc.utf8_length(vocabulary).to_numpy()
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()
