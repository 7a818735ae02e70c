"""Top-k search in one block of vectors using a pivot table (LAESA; Micó, Oncina and Vidal, 1994)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelhouse.llm.kernels.arrays import to_list_array, to_padded_matrix

# Distances have rounding error, so bounds are raised by this fraction of the squared lengths.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotIndex:
    """A few pivot vectors, one per row, whose distances to all other vectors are precomputed."""

    vectors: np.ndarray

    @classmethod
    def far_apart(cls, sample: np.ndarray, n_pivots: int) -> PivotIndex:
        """Select pivots from a sample by farthest-first traversal."""
        sample = sample.astype(np.float64)
        min_distances = np.linalg.norm(sample - sample.mean(axis=0), axis=1)
        pivots = []
        for _ in range(min(n_pivots, len(sample))):
            pivots.append(sample[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
            )
        return cls(np.array(pivots))

    def distances(self, vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, self.vectors.shape[1]).astype(np.float64)
        pivot_distances = [
            np.linalg.norm(matrix - pivot, axis=1) for pivot in self.vectors
        ]
        return to_list_array(np.stack(pivot_distances, axis=1))

    def search(self, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` candidates in the block and the number evaluated."""
        results = [np.empty((4, 0), np.int64)]
        ids, vectors, sq_norms, pivot_table = self._unpacked(candidates)
        distances_by_pivot = pivot_table.T.copy()
        for query_id, query, query_sq_norm, query_distances in zip(
            *self._unpacked(queries)
        ):
            # The triangle inequality gives a lower bound on distance, and so an upper bound on the
            # score: 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2.
            min_distances = np.abs(distances_by_pivot - query_distances[:, None]).max(
                axis=0
            )
            tolerance = _ROUNDING_TOLERANCE * (
                query_sq_norm + sq_norms + query_distances.max() ** 2
            )
            upper_bounds = (query_sq_norm + sq_norms - min_distances**2) / 2 + tolerance
            order = np.argsort(-upper_bounds)
            order = order[ids[order] != query_id]

            best = order[:0]
            scores = np.empty(0, np.int64)
            n_evaluated = 0
            while n_evaluated < len(order) and (
                len(best) < k or upper_bounds[order[n_evaluated]] >= scores[-1]
            ):
                batch = order[n_evaluated : n_evaluated + max(n_evaluated, 4 * k)]
                best = np.append(best, batch)
                scores = np.append(scores, vectors[batch] @ query)
                top_k = _top_k_indices(scores, ids[best], k)
                best = best[top_k]
                scores = scores[top_k]
                n_evaluated = n_evaluated + len(batch)
            results.append(
                np.stack(np.broadcast_arrays(query_id, ids[best], scores, n_evaluated))
            )
        return pa.table(
            list(np.hstack(results)), ["query_id", "vec_id", "score", "evaluated"]
        )

    def _unpacked(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = to_padded_matrix(rows["vector"], self.vectors.shape[1])
        sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        return (
            rows["vec_id"].to_numpy(),
            vectors,
            sq_norms,
            to_padded_matrix(rows["table"], len(self.vectors)),
        )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in descending order, breaking ties by lower id."""
    candidates = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
