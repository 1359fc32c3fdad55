"""Half-open ranges of positions within the rows of a batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from tillwatch.llm.arrays import (
    flatten_lists,
    to_list_column,
    parent_indices,
    ranges,
    run_offsets,
)

SPANS_TYPE = "array<struct<start int, stop int>>"


def total_length(column: str) -> Column:
    """Return the total length of each array of non-overlapping spans in ``column``."""
    zero = lit(0).cast("bigint")
    return aggregate(column, zero, lambda acc, span: acc + span.stop - span.start)


@dataclass(frozen=True)
class Spans:
    """Columnar spans, where span ``i`` covers ``[start[i], stop[i])`` in row ``row[i]``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spans":
        """Build spans from an Arrow column with one list of spans per row."""
        spans, offsets = flatten_lists(column)
        return cls(
            parent_indices(offsets),
            *(spans.field(name).to_numpy() for name in ("start", "stop"))
        )

    @property
    def length(self) -> np.ndarray:
        """The number of positions in each span."""
        return self.stop - self.start

    def column(self, num_rows: int) -> pa.Array:
        """Convert to an Arrow list column with ``num_rows`` rows. Spans must be sorted by row."""
        bounds = [pa.array(bound, pa.int32()) for bound in (self.start, self.stop)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        return to_list_column(spans, np.searchsorted(self.row, np.arange(num_rows + 1)))

    def merged(self, signs: np.ndarray | int = 1) -> "Spans":
        """Return the sorted, maximal ranges where the covering spans' ``signs`` sum above zero."""
        signs = np.broadcast_to(signs, self.row.shape)
        endpoints = np.concatenate(
            [self.row << 32 | self.start, self.row << 32 | self.stop]
        )
        order = np.argsort(endpoints)
        endpoints = endpoints[order]
        depth = np.cumsum(np.concatenate([signs, -signs])[order])
        last_idx = run_offsets(endpoints)[1:] - 1
        bounds = endpoints[last_idx][np.diff(depth[last_idx] > 0, prepend=False)]
        return Spans(
            bounds[::2] >> 32, bounds[::2] & 0xFFFFFFFF, bounds[1::2] & 0xFFFFFFFF
        )

    def extended(self, padding: int) -> "Spans":
        """Return the spans with each end extended by ``padding`` positions."""
        return Spans(self.row, self.start, self.stop + padding)

    def split(self, max_length: int) -> "Spans":
        """Split each span into chunks of at most ``max_length`` positions."""
        num_chunks = -(-self.length // max_length)
        start = np.repeat(self.start, num_chunks) + max_length * ranges(0, num_chunks)
        stop = np.minimum(start + max_length, np.repeat(self.stop, num_chunks))
        return Spans(np.repeat(self.row, num_chunks), start, stop)

    def where(self, condition: np.ndarray) -> "Spans":
        """Return the spans selected by ``condition``."""
        return Spans(self.row[condition], self.start[condition], self.stop[condition])

    def mask(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the covered elements in a flat array. Spans must be :meth:`merged`."""
        bounds = (offsets[self.row] + [self.start, self.stop]).T.ravel()
        lengths = np.diff(bounds, prepend=0, append=offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def totals(self, num_rows: int) -> np.ndarray:
        """Return the total span length for each of ``num_rows`` rows."""
        return np.bincount(self.row, self.length, num_rows).astype(np.int64)

    def cut_from(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Extract the bytes covered by each span."""
        raw = data.tobytes()
        bounds = offsets[self.row] + [self.start, self.stop]
        return [raw[start:stop] for start, stop in zip(*bounds.tolist())]
