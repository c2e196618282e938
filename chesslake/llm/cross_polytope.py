"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

import math
from dataclasses import dataclass

import numpy as np

_SEED = 20_240_303
# Three rounds of a sign flip followed by a Hadamard transform approximate a random rotation.
_SIGN_FLIP_ROUNDS = 3
_QUERY_BATCH_SIZE = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform to each column of power-of-two length."""
    length, stride = len(columns), 1
    while stride < length:
        first, second = columns.reshape(length // stride // 2, 2, -1).transpose(1, 0, 2)
        columns = np.stack([first + second, first - second], axis=1)
        stride = 2 * stride
    return columns.reshape(length, -1) / math.sqrt(length)


@dataclass(frozen=True)
class HashTables:
    """LSH tables whose bucket ids combine a vector's nearest signed axes under several rotations.

    ``axes`` holds the number of coordinates used by each rotation's hash.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def sized(
        cls, num_tables: int, dimensions: int, min_buckets: float
    ) -> "HashTables":
        """Create tables with at least ``min_buckets`` buckets and one full cross-polytope each."""
        full_bits = (dimensions - 1).bit_length() + 1
        num_full, extra_bits = divmod(
            max(full_bits, math.ceil(math.log2(max(min_buckets, 1)))), full_bits
        )
        axes = tuple(
            1 << bits - 1
            for bits in [full_bits] * num_full + [extra_bits] * (extra_bits > 0)
        )
        shape = num_tables, len(axes), _SIGN_FLIP_ROUNDS, axes[0], 1
        return cls(
            np.random.RandomState(_SEED).choice(np.float32([-1, 1]), shape), axes
        )

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` most likely buckets per vector and table, own bucket first.

        The cost of an axis is the squared gap between its projection and that of the nearest axis.
        The cost of a bucket is the sum over its axes.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.axes[0], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return np.stack(
            [self._probe(unit_vectors, signs, num_probes) for signs in self.signs],
            axis=1,
        )

    def recalls(
        self, queries: np.ndarray, neighbours: np.ndarray, max_probes: int
    ) -> np.ndarray:
        """Return the recall over query-neighbour pairs for 1 to ``max_probes`` probes."""
        if not len(queries):
            return np.ones(1)
        neighbour_buckets = self.probes(neighbours, 1)
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        query_batches = np.array_split(
            unique_queries, math.ceil(len(unique_queries) / _QUERY_BATCH_SIZE)
        )
        probed = np.concatenate(
            [self.probes(batch, max_probes) for batch in query_batches]
        )
        hits = np.array(
            [
                (probed[i] == buckets).any(axis=0)
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        return np.logical_or.accumulate(hits, axis=1).mean(axis=0)

    def _probe(
        self, unit_vectors: np.ndarray, rotations: np.ndarray, num_probes: int
    ) -> np.ndarray:
        num_vectors = unit_vectors.shape[1]
        buckets = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for sign_flips, num_axes in zip(rotations, self.axes):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            axis_costs = np.square(projections.max(axis=1, keepdims=True) - projections)
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            if num_probes == 1:
                best_indices = costs.argmin(axis=1, keepdims=True)
            else:
                best_indices = np.argsort(costs, axis=1, stable=True)[:, :num_probes]
            prefix_indices, axis = np.divmod(best_indices, 2 * num_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1) * 2 * num_axes
                + axis
            )
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return buckets
