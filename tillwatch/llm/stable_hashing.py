"""Multi-probe LSH with 2-stable projections for maximum inner product search.

Uses the hash family of Datar et al. and the probe sequence of Lv et al. Both target Euclidean
distance, so vectors are first projected onto a sphere with one extra dimension, where the nearest
neighbour is the vector with the largest inner product.
"""

from dataclasses import dataclass, replace

import numpy as np

# Width of a hash slot, in standard deviations of the projected data.
_BUCKET_WIDTH = 3.5


@dataclass(frozen=True)
class StableHashes:
    """LSH functions whose buckets are tuples of slots ``floor(point @ direction + shift)``.

    The arrays have one row per hash and one column per table. A bucket ID is the dot product of its
    slots and ``weights``, so computing the ID of an adjacent bucket takes a single addition.
    """

    max_norm: float
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, sample: np.ndarray, max_norm: float, num_tables: int, num_hashes: int
    ) -> "StableHashes":
        """Generate random hash functions with the slot width scaled to the spread of ``sample``."""
        rng = np.random.default_rng(0)
        points = _project_to_sphere(sample, max_norm)
        width = _BUCKET_WIDTH * max(np.sqrt(points.var(axis=0).sum()), 1e-6)
        return cls(
            max_norm,
            rng.normal(size=(num_hashes, num_tables, points.shape[1])) / width,
            rng.uniform(size=(num_hashes, num_tables)),
            rng.integers(-(2**63), 2**63, size=(num_hashes, num_tables)),
        )

    def first(self, num_hashes: int) -> "StableHashes":
        """Return a copy with the first ``num_hashes`` hashes per table, giving larger buckets."""
        array_fields = ("directions", "shifts", "weights")
        return replace(
            self, **{name: getattr(self, name)[:num_hashes] for name in array_fields}
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in each table."""
        return self._names(self._projected(_project_to_sphere(vectors, self.max_norm)))

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return each query's top ``count`` buckets across all tables, lowest cost first.

        The farther a query is from a slot boundary, the less likely a neighbour lies across it, so
        a bucket's cost is the sum of squared distances to the boundaries crossed. Costs are
        additive, so keeping the top ``count`` after each hash yields the exact overall result.
        """
        projected = self._projected(
            _project_to_sphere(queries, np.linalg.norm(queries, axis=1)[:, None])
        )
        bucket_ids = self._names(projected)
        costs, tables = np.zeros(bucket_ids.shape), np.indices(bucket_ids.shape)[1]
        for slot_offsets, weights in zip(
            np.moveaxis(projected % 1, 1, 0), self.weights
        ):
            lower_dist = np.take_along_axis(slot_offsets, tables, axis=1)
            step = weights[tables]
            costs = np.hstack(
                [costs, costs + lower_dist**2, costs + (1 - lower_dist) ** 2]
            )
            bucket_ids, tables = np.hstack(
                [bucket_ids, bucket_ids - step, bucket_ids + step]
            ), np.tile(tables, 3)
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, :count]
            costs, bucket_ids, tables = (
                np.take_along_axis(a, top_idx, 1) for a in (costs, bucket_ids, tables)
            )
        return bucket_ids

    def _projected(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.shifts

    def _names(self, projected: np.ndarray) -> np.ndarray:
        slots = np.floor(projected).astype(np.int64)
        return (slots * self.weights).sum(axis=1) + np.arange(slots.shape[2])


def _project_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )
