"""Order vectors by cluster so that similar directions are close together, and pick search entry points for queries.

A *region* is the cluster of vectors with the same nearest centroid. It is subdivided into *districts* by
second-nearest centroid. With at most ``MAX_REGIONS`` centroids, a fixed-size model yields up to a million districts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_REGIONS = 1024
LLOYD_STEPS = 8


@dataclass(frozen=True)
class Regions:
    """Coarse quantizer with unit-length centroids in ``centres``.

    Once nodes are numbered by district, ``starts`` holds each district's first node, then the total node count.
    """

    centres: np.ndarray
    starts: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int) -> Regions:
        """Fit spherical k-means, initialised from the first rows of ``sample``, which must be in random order."""
        points = normalize_rows(sample)
        centroids = points[: min(n_clusters, MAX_REGIONS)]
        for _ in range(LLOYD_STEPS if len(points) else 0):
            sums = centroids / 2
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
            centroids = normalize_rows(sums)
        return cls(centroids)

    def districts(self, vectors: pa.ListArray) -> np.ndarray:
        nearest = self._nearest(
            normalize_rows(as_matrix(vectors, self.centres.shape[1])), 2
        )
        return nearest[:, 0] * len(self.centres) + nearest[:, -1]

    def doors(self, vectors: pa.ListArray, n_entry_points: int) -> np.ndarray:
        """Return search entry nodes, indexed by ``[vector, entry point]``.

        The first comes from the vector's own district. The rest come from the next-nearest regions, each from the
        district whose second-nearest centroid is the vector's nearest.
        """
        points = normalize_rows(as_matrix(vectors, self.centres.shape[1]))
        nearest = self._nearest(points, max(n_entry_points, 2))
        district_ids = nearest * len(self.centres) + nearest[:, :1]
        district_ids[:, 0] = nearest[:, 0] * len(self.centres) + nearest[:, :2][:, -1]
        start = self.starts[district_ids]
        end = self.starts[district_ids + 1]
        vector_hash = points.view(np.uint32).sum(axis=1, keepdims=True, dtype=np.int64)
        return np.minimum(
            start + vector_hash % np.maximum(end - start, 1), self.starts[-1] - 1
        )

    def _nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        return np.argsort(-points @ self.centres.T, kind="stable")[:, :k]


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows to float32, rescaling first to avoid overflow and underflow. Zero rows stay zero."""
    scaled = matrix / np.abs(matrix).max(
        axis=1, keepdims=True, initial=np.finfo(matrix.dtype).smallest_subnormal
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)
