"""Encode a corpus into byte-level BPE token ids and decode it back. Neither requires a shuffle."""

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.llm.arrays import Batches, flatten_bytes, split_batches_by_size
from tillwatch.llm.bpe_transducer import (
    Transducer,
    Utf8StreamDecoder,
    evict_newest_half,
    parse_ranks,
)
from tillwatch.llm.tables import valid_utf8_text
from tillwatch.sources.shipping import ship_package

# Pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
# A token never spans two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Hexadecimal code points that became letters or digits after Unicode 16. The `regex` package
# recognizes them, but tiktoken splits them as other symbols, and our ids must match tiktoken's.
_RECENT_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_LETTERS
)

# Match one enclosing range first, which is many times faster than testing every range.
_RECENT_LETTER = re.compile(
    f"[{_RECENT_RANGES[0]}-{_RECENT_RANGES[-1]}](?<=[{_RECENT_RANGES}])"
)

# Pieces up to this size are cached in a byte buffer, and recurring ones also in a dict.
_MAX_CACHE_KEY_BYTES = 48
_BUFFER_BYTES, _RECURRING_PIECES = 2**24, 2**16

_IDS_PER_BATCH = 2**16


class Tokenizer:
    """A BPE vocabulary and split pattern. Token ids are packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)

    def __reduce__(self):
        return Tokenizer, (self._ranks, self._pattern.pattern)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a rank file from a URL that Spark can read or a path on the submitting machine.

        Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        if "://" in path:
            content = spark.read.format("binaryFile").load(path).first()["content"]
            return cls(parse_ranks(bytes(content).splitlines()), pattern)
        with open(path, "rb") as rank_file:
            return cls(parse_ranks(rank_file), pattern)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids, without special tokens."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Incrementally decode chunks of packed token ids. Unknown ids become U+FFFD."""
        decoder = Utf8StreamDecoder()
        for chunk in chunks:
            ids = np.minimum(np.frombuffer(chunk, "<u4"), len(self._tokens) - 1)
            yield decoder.feed(flatten_bytes(self._tokens.take(ids))[0].tobytes())
        yield decoder.finish()

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token ids to text."""
        size = 4 * _IDS_PER_BATCH
        chunks = (
            packed_ids[start : start + size]
            for start in range(0, len(packed_ids), size)
        )
        return "".join(self.decode_stream(chunks))

    def _split(self, text: str) -> list[str]:
        masked, num_replaced = _RECENT_LETTER.subn("\N{REPLACEMENT CHARACTER}", text)
        if not num_replaced:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _pieces(self) -> "_RecentPieces":
        return _RecentPieces(Transducer(self._ranks))

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self._ranks.items()}
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [by_id.get(n, unknown) for n in range(max(by_id) + 2)], pa.large_binary()
        )


class _RecentPieces(dict):
    """A two-level cache from pre-tokenized pieces to packed token ids.

    Short pieces are cached in a byte buffer that is cleared when full. Each entry holds a piece and
    its ids, both length-prefixed. Lookups go by hash and then compare bytes, so a collision only
    causes a cache miss. Most pieces are rare, so only recurring ones are promoted to the dict,
    which is faster but uses far more memory.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._transducer = transducer
        self._empty_buffer()

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > _MAX_CACHE_KEY_BYTES:
            return self._encode(data)
        key = len(data).to_bytes() + data
        slot = hash(piece) % len(self._starts)
        buffer, start = self._buffer, self._starts[slot]
        if buffer.startswith(key, start):
            if len(self) >= _RECURRING_PIECES:
                evict_newest_half(self)
            start += len(key) + 1
            self[piece] = packed_ids = bytes(buffer[start : start + buffer[start - 1]])
            return packed_ids
        packed_ids = self._encode(data)
        if len(buffer) >= _BUFFER_BYTES:
            self._empty_buffer()
        self._starts[slot] = len(self._buffer)
        self._buffer += key + len(packed_ids).to_bytes() + packed_ids
        return packed_ids

    def _encode(self, data: bytes) -> bytes:
        ids = self._transducer.encode(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _empty_buffer(self) -> None:
        self._buffer, self._starts = bytearray(), array("I", [0]) * (_BUFFER_BYTES // 8)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``token_ids``, packed for training.

    With ``decode_again``, the same pass adds a ``decoded`` column for round-trip verification. Null
    text is treated as empty. Null and duplicate doc ids pass through; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        # Workers are reused, so free memory Arrow kept from earlier jobs; the caches cannot use it.
        pa.default_memory_pool().release_unused()
        for batch in split_batches_by_size(batches):
            packed_ids = list(map(tokenizer_bc.value.encode, batch["text"].to_pylist()))
            token_counts = [len(ids) // 4 for ids in packed_ids]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "token_ids": packed_ids,
            }
            if decode_again:
                columns["decoded"] = list(map(tokenizer_bc.value.decode, packed_ids))
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_tokens bigint, token_ids binary"
        + ", decoded string" * decode_again
    )
    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``token_ids`` give empty text."""
    ship_package(encoded_docs.sparkSession)
    tokenizer_bc = encoded_docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "token_ids"):
            texts = [
                tokenizer_bc.value.decode(ids or b"")
                for ids in batch["token_ids"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded_docs.select(col("doc_id").cast("bigint"), "token_ids")
    return df.mapInArrow(decode_batches, "doc_id bigint, text string")
