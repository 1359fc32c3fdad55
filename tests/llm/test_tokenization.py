import codecs
import gc
import os
import random
import string
import struct
import sys
import tracemalloc
import unicodedata
import weakref
from functools import cache
from pathlib import Path

import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, collect_tuples
from tillwatch.llm.bpe_transducer import Transducer, Utf8StreamDecoder, parse_ranks
from tillwatch.llm.tokenization import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tillwatch.sources.inputs import create_local_dataframe

thorough_settings = settings(deadline=None, database=None, max_examples=200)


def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


@cache
def both_tokenizers() -> tuple[Tokenizer, tiktoken.Encoding]:
    ranks = parse_ranks(rank_file().read_bytes().splitlines())
    reference = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(ranks), reference


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def random_words(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        " " + "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(count)
    ]


@thorough_settings
@given(st.text() | st.text("aethr 's\n\t1!\x1c\x85é東🙂", max_size=200))
def test_encode_matches_tiktoken_and_stream_decode_round_trips(text):
    tokenizer, reference = both_tokenizers()
    ids = reference.encode_ordinary(text)
    assert tokenizer.encode(text) == pack_token_ids(ids)
    assert (
        "".join(tokenizer.decode_stream(pack_token_ids([token_id]) for token_id in ids))
        == text
    )


def test_encode_matches_tiktoken_for_new_unicode_letters_and_digits():
    tokenizer, reference = both_tokenizers()
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"{char}'s" for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    assert not [
        text
        for text in texts
        if tokenizer.encode(text) != pack_token_ids(reference.encode_ordinary(text))
    ]


@thorough_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_transducer_matches_tiktoken_for_arbitrary_merge_ranks(merges, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "t", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert Transducer(ranks).encode(text.encode()) == reference.encode_ordinary(text)


def test_transducer_lookahead_is_bounded():
    transducer = Transducer(parse_ranks(rank_file().read_bytes().splitlines()))
    for pattern in ("a", " ", "-", "ha", "ation", "東京", "\n"):
        state = b""
        for byte in pattern.encode() * 2000:
            state, _ = transducer.step(state + bytes([byte]))
            assert len(state) < 100


def test_cache_memory_is_bounded_for_many_distinct_words():
    tokenizer = Tokenizer(parse_ranks(rank_file().read_bytes().splitlines()))
    text = "".join(random_words(60_000))
    tokenizer.encode("")
    tracemalloc.start()
    try:
        ids = tokenizer.encode(text)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids == pack_token_ids(both_tokenizers()[1].encode_ordinary(text))
    assert retained_bytes < 28 * 2**20


def test_transducer_is_freed_with_gc_disabled():
    transducer = Transducer(parse_ranks(rank_file().read_bytes().splitlines()))
    transducer.encode(b" unrememberable")
    transducer_ref = weakref.ref(transducer)
    gc.disable()
    try:
        del transducer
        assert transducer_ref() is None
    finally:
        gc.enable()


def test_encode_handles_cache_collisions_and_evictions(monkeypatch):
    monkeypatch.setattr("tillwatch.llm.tokenization._RECURRING_PIECES", 2)
    monkeypatch.setattr("tillwatch.llm.tokenization._BUFFER_BYTES", 512)
    monkeypatch.setattr("tillwatch.llm.bpe_transducer._MAX_TRANSITIONS", 512)
    words = random_words(30) + [
        " " + char * n for char in "a\0\1東" for n in range(1, 60)
    ]
    text = "".join("".join(words[n : n + 4]) * 2 for n in range(len(words)))
    tokenizer = Tokenizer(parse_ranks(rank_file().read_bytes().splitlines()))
    assert tokenizer.encode(text) == pack_token_ids(
        both_tokenizers()[1].encode_ordinary(text)
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_invalid_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == codecs.decode(b"".join(chunks), "utf-8", "replace")


def test_all_documents_round_trip_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 5000, "many wörds, " * 40_000]
    rows = [*enumerate(texts), (1, "the id again"), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )
    tokenizer = Tokenizer.load(spark, rank_file().as_uri())
    reference = both_tokenizers()[1]
    encoded_df = encode_documents(docs_df, tokenizer)
    expected = [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert collect_tuples(encoded_df) == sort_rows(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )

    decoded_df = decode_documents(encoded_df, tokenizer)
    assert collect_tuples(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert encode_documents(docs_df.limit(0), tokenizer).isEmpty()


def test_unknown_token_id_decodes_to_replacement_character():
    assert (
        both_tokenizers()[0].decode(pack_token_ids([2**31]))
        == "\N{REPLACEMENT CHARACTER}"
    )
