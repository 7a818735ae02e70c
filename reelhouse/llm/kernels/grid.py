"""The block-pair kernel of an epsilon grid order similarity join (Böhm et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import sqrt

import numpy as np
import pyarrow as pa

from reelhouse.llm.kernels.arrays import to_list_array, to_padded_matrix

LEAF_SIZE = 256


def compute_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of one partition's unit vectors, each augmented with a constant 1."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        vectors, norms = _rescale_vectors(batch["vector"], width)
        augmented = np.pad(
            vectors / norms[:, None], ((0, 0), (0, 1)), constant_values=1
        )
        moments += augmented.T @ augmented
    if moments.any():
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "total": moments.ravel()}
        )


def compute_principal_axes(moments: np.ndarray, n_axes: int) -> np.ndarray:
    """Return the top principal components as columns, given the sums from ``compute_moments``."""
    means = moments / moments[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]


@dataclass(frozen=True)
class Grid:
    """A grid over orthonormal axes. Projecting onto these axes never increases a distance."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between two matching unit vectors, plus a rounding tolerance."""
        return sqrt(2 - 2 * self.min_cosine) + 1e-6

    def points(self, vectors: pa.Array) -> pa.Array:
        scaled, norms = _rescale_vectors(vectors, len(self.axes))
        return to_list_array(scaled @ self.axes / norms[:, None])

    def link_blocks(self, rows: pa.Table) -> pa.Table:
        """Join two blocks, or self-join one block, on cosine similarity.

        Returns each matched vector's match count (``links``) and local component ``root``.
        """
        rows = rows.sort_by("position")
        ids, copies, blocks = (
            rows[name].to_numpy() for name in ("node", "copies", "block")
        )
        vectors, norms = _rescale_vectors(rows["vector"], len(self.axes))
        left_block = slice(0, int(np.searchsorted(blocks, blocks[0], "right")))
        right_block = slice(int(np.searchsorted(blocks, blocks[-1])), len(blocks))

        link_counts = np.zeros(len(ids), np.int64)
        id_order = np.argsort(ids)
        rank = np.argsort(id_order)
        roots = np.arange(len(ids))
        unit_f32 = (vectors / norms[:, None]).astype(np.float32)
        tolerance = (len(self.axes) + 2) * np.finfo(np.float32).eps
        for a, b in self.near_leaves(
            to_padded_matrix(rows["point"], self.axes.shape[1]), left_block, right_block
        ):
            # Most leaf pairs have no matches, and single precision is enough to rule them out.
            if (unit_f32[a] @ unit_f32[b].T).max() >= self.min_cosine - tolerance:
                is_match = (
                    vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
                    >= self.min_cosine
                )
                left, right = np.nonzero(np.triu(is_match, 1) if a == b else is_match)
                np.add.at(link_counts[a], left, copies[b][right])
                np.add.at(link_counts[b], right, copies[a][left])
                roots = _union_edges(roots, rank[a][left], rank[b][right])
        matched = np.flatnonzero(link_counts)
        root_ids = ids[id_order[roots[rank[matched]]]]
        return pa.table(
            {"node": ids[matched], "links": link_counts[matched], "root": root_ids}
        )

    def near_leaves(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Bisect two ranges of sorted points into leaf pairs, pruning pairs over epsilon apart."""

        @cache
        def get_bounding_box(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
            return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

        def join_ranges(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
            (a_min, a_max), (b_min, b_max) = get_bounding_box(
                a.start, a.stop
            ), get_bounding_box(b.start, b.stop)
            gaps = np.maximum(np.maximum(a_min - b_max, b_min - a_max), 0)
            if gaps @ gaps > self.epsilon**2:
                return
            a, b = sorted((a, b), key=lambda interval: interval.start - interval.stop)
            if a.stop - a.start <= LEAF_SIZE:
                yield a, b
                return
            middle = (a.start + a.stop) // 2
            low = slice(a.start, middle)
            high = slice(middle, a.stop)
            child_pairs = (
                [(low, low), (low, high), (high, high)]
                if a == b
                else [(low, b), (high, b)]
            )
            for pair in child_pairs:
                yield from join_ranges(*pair)

        return join_ranges(a, b)


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = to_padded_matrix(vectors, width)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)


def _union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points to its component's minimum node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
