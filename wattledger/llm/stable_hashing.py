"""Locality-sensitive hashing using p-stable projections, with query-directed probing.

Based on Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and Lv et al.,
"Multi-Probe LSH" (2007).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def project_to_unit_sphere(
    vectors: np.ndarray, radius: float | None = None
) -> np.ndarray:
    """Project vectors onto a unit sphere with one extra dimension, where maximum inner product means minimum distance.

    Indexed vectors are divided by ``radius``, their maximum norm. For queries, omit ``radius`` to normalize each one.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.where(norms > 0, norms, 1) if radius is None else radius
    return np.hstack(
        [vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family. Each table buckets a point by quantizing ``hashes`` random projections into slots of ``width``.

    With zero hashes, each table has a single bucket and the search is exact.
    """

    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket id of each point in each table."""
        return np.column_stack(
            [self._locate(points, table)[0] for table in range(self.tables)]
        )

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the ``probes`` buckets most likely to contain each point's neighbours in each table, best first."""
        return np.stack(
            [self._probe(points, table) for table in range(self.tables)], axis=1
        )

    def _locate(
        self, points: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket ids, the fractional offsets within each slot, and each projection's bucket id stride."""
        rng = np.random.default_rng(table)
        base, *strides = rng.integers(-(2**62), 2**62, self.hashes + 1)
        strides = np.array(strides, np.int64)
        projections = points @ rng.normal(
            size=(points.shape[1], self.hashes)
        ) / self.width + rng.random(self.hashes)
        slots = np.floor(projections)
        return slots.astype(np.int64) @ strides + base, projections - slots, strides

    def _probe(self, points: np.ndarray, table: int) -> np.ndarray:
        """Perturb each slot by -1, 0 or +1, and rank the buckets by total squared distance to the boundaries crossed.

        Costs are additive, so pruning to the best ``probes`` perturbations after each slot gives the exact result.
        """
        base_buckets, slot_offsets, strides = self._locate(points, table)
        buckets = base_buckets[:, None]
        costs = np.zeros((len(points), 1))
        for offset, stride in zip(slot_offsets.T[:, :, None], strides):
            buckets = np.hstack([buckets, buckets - stride, buckets + stride])
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            if costs.shape[1] > self.probes:
                best_indices = np.argpartition(costs, self.probes - 1, axis=1)[
                    :, : self.probes
                ]
                buckets = np.take_along_axis(buckets, best_indices, 1)
                costs = np.take_along_axis(costs, best_indices, 1)
        return np.take_along_axis(buckets, np.argsort(costs, axis=1), 1)
