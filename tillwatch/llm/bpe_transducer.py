"""Byte-pair encoding (BPE) as a finite-state transducer, and UTF-8 decoding as a state machine.

Two properties allow BPE to run left to right. Any contiguous token sequence within an encoding is
the encoding of its own bytes, and a token sequence is a valid encoding if every adjacent pair is.
"""

import base64
from collections.abc import Callable, Hashable, Iterable
from itertools import islice, pairwise
from math import inf
from weakref import ref

Tokens = tuple[bytes, ...]

# Maximum number of cached transitions. Evicted transitions are recomputed on demand.
_MAX_TRANSITIONS = 2**18


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Parse a rank file. Each line has a Base64 token and its rank, which is also its token ID."""
    fields = filter(None, map(bytes.split, lines))
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def evict_newest_half(cache: dict) -> None:
    """Evict the newest half of a cache, since frequently used entries tend to be added early."""
    oldest_entries = dict(islice(cache.items(), len(cache) // 2))
    cache.clear()
    cache.update(oldest_entries)


class _MethodCache(dict):
    """Bounded cache that memoizes a method's results by argument.

    Holds a weak reference to the method's instance, so both are freed as soon as it is unused.
    """

    def __init__(self, method: Callable, capacity: int):
        super().__init__()
        self._function = method.__func__
        self._owner = ref(method.__self__)
        self._capacity = capacity

    def __missing__(self, key: Hashable):
        result = self._function(self._owner(), key)
        if len(self) >= self._capacity:
            evict_newest_half(self)
        self[key] = result
        return result


class Transducer:
    """Single-pass BPE encoder, equivalent to repeatedly merging the lowest-ranked pair.

    Simulates a nondeterministic automaton by tracking every possible start of the current token and
    emitting the common prefix of the candidate encodings. The state is the bytes not yet emitted: a
    lookahead buffer bounded by the vocabulary, regardless of input length. States and transitions
    are built lazily.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._outputs = _MethodCache(self._transition, _MAX_TRANSITIONS)
        self._encodings = _MethodCache(self._extend_encoding, _MAX_TRANSITIONS // 3)
        self._is_encoding = _MethodCache(self._survives_merging, _MAX_TRANSITIONS // 8)
        # Intern outputs, as many transitions share one. The next state is derived from the output.
        self._shared = _MethodCache(self._output, _MAX_TRANSITIONS // 8)

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece of text as token IDs. A piece already in the vocabulary is not split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        start, token_ids = 0, []
        for stop in range(1, len(piece) + 1):
            if (pending := piece[start:stop]) not in self._unfinished:
                length, emitted = self._outputs[pending]
                start += length
                token_ids += emitted
        token_ids += map(self._ranks.__getitem__, self._encodings[piece[start:]])
        return token_ids

    def step(self, pending: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Return the next state and emitted token IDs, given the current state plus one byte."""
        if pending in self._unfinished:
            return pending, ()
        length, emitted = self._outputs[pending]
        return pending[length:], emitted

    def _transition(self, pending: bytes) -> tuple[int, tuple[int, ...]]:
        """Return the output for the common prefix of all candidate encodings of ``pending``."""
        candidates = [
            self._encodings[pending[:start]]
            for start in range(1, len(pending) + 1)
            if pending[start:] in self._unfinished
        ]
        common_prefix = []
        for left, right in zip(min(candidates), max(candidates)):
            if left != right:
                break
            common_prefix.append(left)
        return self._shared[tuple(common_prefix)]

    def _output(self, tokens: Tokens) -> tuple[int, tuple[int, ...]]:
        """Return the total byte length and the IDs of ``tokens``."""
        return sum(map(len, tokens)), tuple(map(self._ranks.__getitem__, tokens))

    def _extend_encoding(self, text: bytes) -> Tokens:
        """Encode ``text`` by extending a prefix's encoding with the only compatible final token."""
        for start in range(len(text)):
            if (last_token := text[start:]) in self._ranks:
                tokens = (*self._encodings[text[:start]], last_token)
                if len(last_token) == 1 or self._is_encoding[tokens[-2:]]:
                    return tokens
        return ()

    def _survives_merging(self, tokens: Tokens) -> bool:
        """Check whether applying BPE merges to the concatenated bytes reproduces ``tokens``."""
        text = b"".join(tokens)
        parts = [text[i : i + 1] for i in range(len(text))]
        get_rank = self._ranks.get
        pair_ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while pair_ranks and (min_rank := min(pair_ranks)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts[i + 1]
            del parts[i + 1], pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return tuple(parts) == tokens


# Map each UTF-8 lead byte to its continuation byte count and the valid range of the next byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_LEAD_BYTE_TRANSITIONS = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, _CONTINUATION_BYTES)),
    **dict.fromkeys(range(0xE0, 0xF0), (2, _CONTINUATION_BYTES)),
    **dict.fromkeys(range(0xF0, 0xF5), (3, _CONTINUATION_BYTES)),
    0xE0: (2, range(0xA0, 0xC0)),
    0xED: (2, range(0x80, 0xA0)),
    0xF0: (3, range(0x90, 0xC0)),
    0xF4: (3, range(0x80, 0x90)),
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder for byte chunks, such as tokens, that may end mid-character.

    Incomplete characters are buffered between calls. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        data = self._unfinished + data
        bytes_seen = 0
        bytes_needed = 0
        valid_range = _CONTINUATION_BYTES
        # UTF-8 resynchronizes at every lead byte, so only the last three bytes determine the state.
        for byte in data[-3:]:
            if bytes_needed and byte in valid_range:
                bytes_seen = bytes_seen + 1
                bytes_needed = bytes_needed - 1
                valid_range = _CONTINUATION_BYTES
            else:
                bytes_seen, (bytes_needed, valid_range) = 1, _LEAD_BYTE_TRANSITIONS.get(
                    byte, (0, _CONTINUATION_BYTES)
                )
        boundary = len(data) - bytes_seen if bytes_needed else len(data)
        self._unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush buffered bytes at the end of the stream and reset the decoder."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
