"""Build a suffix array over many texts by distributed prefix doubling, up to the window length.

Each position has a rank that orders its suffix by the first ``prefix_length`` bytes. A round pairs
that rank with the one ``offset`` positions ahead, sorts all pairs across the cluster and reranks
them, which extends the prefix by ``offset``. Suffixes that have become unique are pruned.

Positions stay in equal-sized blocks. Each block emits its distinct pairs once, packed by range
partition, and receives the new ranks in the same order. A frequent prefix therefore costs one entry
per block, and positions do not need to be sent with the pairs.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, monotonically_increasing_id

from tillwatch.llm.arrays import (
    Batches,
    to_binary_column,
    sliding_uint64,
    flatten_bytes,
    to_list_column,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    stable_argsort,
)
from tillwatch.llm.spans import SPANS_TYPE, Spans
from tillwatch.llm.steps import get_shuffle_partitions, stored_step
from tillwatch.sources.scratch import materialize_measured

_BLOCK_POSITIONS = 2**19

# Limits on the range partitions and on the sample of pairs used to choose their boundaries.
_MAX_RANGES = 2**20
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 2**23

# Above this many ranges, packets are too small to be worth compressing individually.
_MAX_COMPRESSED_RANGES = 2**11

# The initial rank is the suffix's leading bytes: as many as fit in a non-negative int64.
_INITIAL_PREFIX_LENGTH = 7
_UNIQUE = -1

_BLOCK_FIELDS = (
    "doc_ids array<bigint>, starts array<array<int>>, lengths array<bigint>, ranks binary, "
    "open bigint"
)
_PACKET_SCHEMA = "block bigint, range bigint, numbers binary"


@stored_step
def windows_seen_earlier(pieces: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` of each piece's windows that also occur under a smaller ``doc_id``.

    ``pieces`` has ``text`` (binary), ``doc_id`` and ``starts``; the last two are passed through.
    Pieces without such windows are omitted. No hashing is involved, so the result is exact.
    """
    prefix_length = min(_INITIAL_PREFIX_LENGTH, window)
    offsets = []
    while prefix_length < window or not offsets:
        offsets.append(min(prefix_length, window - prefix_length))
        prefix_length += offsets[-1]

    blocks = pieces.mapInArrow(_split_into_blocks, _BLOCK_FIELDS)
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    for i in range(len(offsets)):
        blocks, metrics = materialize_measured(
            blocks.where("open > 0"), open=F.sum("open")
        )
        if not metrics["open"]:
            return pieces.select(
                "doc_id", "starts", array().cast(SPANS_TYPE).alias("spans")
            ).limit(0)
        num_ranges = max(
            get_shuffle_partitions(blocks), metrics["open"] // _BLOCK_POSITIONS + 1
        )
        current_round = _DoublingRound(
            window, tuple(offsets[i:]), i == 0, min(num_ranges, _MAX_RANGES)
        )
        responses = _distributed_sample_sort(blocks, current_round, metrics["open"])
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        blocks = cogrouped.applyInArrow(
            lambda block, packets: current_round.reranked(block, packets),
            f"{_BLOCK_FIELDS}, block bigint",
        )
    schema = f"doc_id bigint, starts array<int>, spans {SPANS_TYPE}"
    return cogrouped.applyInArrow(
        lambda block, packets: current_round.later_windows(block, packets), schema
    )


@dataclass(frozen=True)
class _DoublingRound:
    """One prefix-doubling round. ``offsets`` holds its offset, then those of the later rounds."""

    window: int
    offsets: tuple[int, ...]
    is_first: bool
    ranges: int

    @property
    def is_last(self) -> bool:
        return len(self.offsets) == 1

    def sample(self, fraction: float, batches: Batches) -> Batches:
        """Sample a fraction of the rank pairs for choosing range partition boundaries."""
        for block in _iter_blocks(batches):
            pairs = self._pairs(block)[1]
            rng = np.random.default_rng(block["block"][0].as_py())
            sampled = rng.choice(pairs, rng.binomial(len(pairs), fraction))
            yield pa.record_batch({"first": sampled[:, 0], "second": sampled[:, 1]})

    def packets(self, splitters: np.ndarray, batches: Batches) -> Batches:
        """Pack each block's distinct pairs into one packet per range.

        In the last round, each pair also carries its minimum ``doc_id`` within the block.
        """
        for block in _iter_blocks(batches):
            positions, runs, pairs = self._sorted_pairs(block)
            bounds = np.r_[
                0, np.searchsorted(_to_sort_keys(pairs), splitters), len(pairs)
            ]
            if self.is_last and len(pairs):
                doc_ids = block["doc_ids"][0].values.to_numpy()[
                    parent_indices(_piece_offsets(block))
                ]
                pairs = np.column_stack(
                    [pairs, np.minimum.reduceat(doc_ids[positions], runs[:-1])]
                )
            nonempty_ranges = np.flatnonzero(np.diff(bounds))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(nonempty_ranges)),
                    "range": nonempty_ranges,
                    "numbers": self._packed(
                        pairs, np.r_[bounds[nonempty_ranges], len(pairs)]
                    ),
                }
            )

    def answers(self, packets: pa.Table) -> pa.Table:
        """Sort one range and map each pair to twice its new rank, plus one if blocks share it.

        In the last round, map each pair to its minimum ``doc_id`` instead.
        """
        pairs, packet_offsets = self._unpacked(packets, width=2 + self.is_last)
        order, runs = _sort_pairs(pairs)
        run_lengths = np.diff(runs)
        if self.is_last:
            run_values = np.minimum.reduceat(pairs[order, 2], runs[:-1])
        else:
            ranks = (packets["range"][0].as_py() << 31) + np.arange(len(run_lengths))
            run_values = 2 * ranks + (run_lengths > 1)
        responses = np.empty((len(order), 1), np.int64)
        responses[order, 0] = np.repeat(run_values, run_lengths)
        return packets.drop_columns("numbers").append_column(
            "numbers", self._packed(responses, packet_offsets)
        )

    def reranked(self, block: pa.Table, packets: pa.Table) -> pa.Table:
        """Return the block with updated ranks, pruning suffixes that have become unique."""
        positions, runs, _ = self._sorted_pairs(block)
        responses = self._in_order(packets)
        run_lengths = np.diff(runs)
        is_repeated = (responses & 1 == 1) | (run_lengths > 1)
        ranks = np.full(_piece_offsets(block)[-1], _UNIQUE)
        ranks[positions] = np.repeat(
            np.where(is_repeated, responses >> 1, _UNIQUE), run_lengths
        )
        updates = {
            "ranks": [_compress(ranks[:, None])],
            "open": [run_lengths[is_repeated].sum()],
        }
        return pa.table(
            {name: updates.get(name, block[name]) for name in block.column_names}
        )

    def later_windows(self, block: pa.Table, packets: pa.Table) -> pa.Table:
        """Return the block's windows that also occur in a document with a smaller id."""
        positions, runs, _ = self._sorted_pairs(block)
        doc_ids = block["doc_ids"][0].values
        offsets = _piece_offsets(block)
        piece = parent_indices(offsets)[positions]
        start = positions - offsets[piece]
        is_duplicate = (
            np.repeat(self._in_order(packets), np.diff(runs))
            < doc_ids.to_numpy()[piece]
        )
        spans = Spans(piece, start, start + 1).where(is_duplicate).merged()
        columns = {"doc_id": doc_ids, "starts": block["starts"][0].values}
        return pa.table(columns | {"spans": spans.column(len(doc_ids))}).take(
            np.unique(spans.row)
        )

    def _pairs(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions candidate duplicate windows still need, and their rank pairs."""
        ranks = _decompress(block["ranks"][0], width=1).ravel()
        if self.is_first:
            padded = np.concatenate([ranks.astype(np.uint8), np.zeros(7, np.uint8)])
            prefix_length = self.window - sum(self.offsets)
            ranks = (sliding_uint64(padded) >> 8 * (8 - prefix_length)).view(np.int64)
        bounds = _piece_offsets(block)
        is_needed = ranks != _UNIQUE
        for offset in self.offsets:
            is_needed &= np.roll(is_needed, -offset)
        is_needed &= np.arange(len(ranks)) + self.window <= np.repeat(
            bounds[1:], np.diff(bounds)
        )
        for offset in self.offsets[1:]:
            is_needed |= np.roll(is_needed, offset)
        positions = np.flatnonzero(is_needed)
        return positions, np.column_stack(
            [ranks[positions], ranks[positions + self.offsets[0]]]
        )

    def _sorted_pairs(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions sorted by rank pair, the run offsets, and the distinct pairs."""
        positions, pairs = self._pairs(block)
        order, runs = _sort_pairs(pairs)
        return positions[order], runs, pairs.take(order[runs[:-1]], axis=0)

    def _packed(self, rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if self.ranges > _MAX_COMPRESSED_RANGES:
            return to_binary_column(rows.ravel(), offsets * rows.shape[1])
        return pa.array(
            [_compress(rows[a:b]) for a, b in pairwise(offsets)], pa.binary()
        )

    def _unpacked(self, packets: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        if self.ranges > _MAX_COMPRESSED_RANGES or not packets.num_rows:
            data, offsets = flatten_bytes(packets["numbers"])
            return data.view(np.int64).reshape(-1, width), offsets // (8 * width)
        parts = [_decompress(packet, width) for packet in packets["numbers"]]
        return np.concatenate(parts), lengths_to_offsets(list(map(len, parts)))

    def _in_order(self, packets: pa.Table) -> np.ndarray:
        return self._unpacked(packets.sort_by("range"), width=1)[0].ravel()


def _split_into_blocks(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for start, stop in pairwise(run_offsets(offsets[:-1] // _BLOCK_POSITIONS)):
            list_offsets = np.array([0, stop - start])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_column(
                        batch["doc_id"][start:stop], list_offsets
                    ),
                    "starts": to_list_column(batch["starts"][start:stop], list_offsets),
                    "lengths": to_list_column(
                        np.diff(offsets[start : stop + 1]), list_offsets
                    ),
                    "ranks": [_compress(data[offsets[start] : offsets[stop], None])],
                    "open": [offsets[stop] - offsets[start]],
                }
            )


def _distributed_sample_sort(
    blocks: DataFrame, current_round: _DoublingRound, num_active: int
) -> DataFrame:
    """Sample sort all blocks' pairs, returning one response per packet in that packet's order."""
    fraction = (
        min(current_round.ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, num_active)
        / num_active
    )
    sampled = blocks.mapInArrow(
        partial(current_round.sample, fraction), "first bigint, second bigint"
    )
    sample_keys = np.sort(_to_sort_keys(np.column_stack(sampled.toArrow().columns)))
    splitters = np.unique(sample_keys[:: len(sample_keys) // current_round.ranges + 1])
    packets = blocks.mapInArrow(
        partial(current_round.packets, splitters), _PACKET_SCHEMA
    )
    return packets.groupBy("range").applyInArrow(
        lambda group: current_round.answers(group), _PACKET_SCHEMA
    )


def _sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the pairs, and the offsets of each run of equal pairs."""
    first, second = np.ascontiguousarray(pairs.T[:2])
    order = np.argsort(second)
    order = order[stable_argsort(np.unique(first, return_inverse=True)[1][order])]
    return order, run_offsets(first[order], second[order])


def _to_sort_keys(pairs: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(pairs, ">i8").view("S16").ravel()


def _iter_blocks(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _piece_offsets(block: pa.Table) -> np.ndarray:
    return lengths_to_offsets(block["lengths"][0].values.to_numpy())


def _compress(rows: np.ndarray) -> bytes:
    """Compress integer rows in byte-plane order, since their high bytes rarely vary."""
    planes = np.ascontiguousarray(rows, "<i8").view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress(compressed: pa.BinaryScalar, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8).reshape(
        8 * width, -1
    )
    return np.ascontiguousarray(planes.T).view("<i8")
