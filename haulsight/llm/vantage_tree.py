"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard of vectors."""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128
NO_ID = np.iinfo(np.int64).max

# Relative tolerance that prevents floating-point error from pruning a true neighbour.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored implicitly in the row order of its arrays.

    A range longer than `LEAF_SIZE` starts with its vantage point, whose radius is stored in `radii`. The inner
    subtree follows (distance <= radius), then the outer subtree (distance >= radius), each with half of the rest.
    """

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "VantageTree":
        """Build the tree. The result is independent of input row order, so task retries are deterministic."""
        order = np.argsort(ids)
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start > LEAF_SIZE:
                row_indices = order[start:end]
                # Use the point furthest from the centroid, as it gives the widest spread of distances.
                vantage_index = _euclidean_distances(
                    points[row_indices], points[row_indices].mean(axis=0)
                ).argmax()
                distances = _euclidean_distances(
                    points[row_indices], points[row_indices[vantage_index]]
                )
                distance_order = distances.argsort(kind="stable")
                order[start:end] = row_indices[distance_order]
                middle = _midpoint(start, end)
                radii[start] = distances[distance_order[middle - start]]
                stack += [(start + 1, middle), (middle, end)]
        return cls(ids[order], points[order], radii)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, count: int, relaxation: float
    ) -> "Nearest":
        """Find the `count` nearest neighbours of each query, excluding the point with the query's own id.

        By the triangle inequality, a query's distance from a node's boundary is a lower bound on its distance to any
        point on the far side. That subtree is pruned if `relaxation` times the bound exceeds the current k-th distance.
        """
        nearest = Nearest(queries, query_ids, count)
        initial_leaf = np.zeros(len(queries), np.intp)

        def visit(
            start: int, end: int, query_indices: np.ndarray, is_first_pass: bool
        ) -> None:
            if not len(query_indices):
                return
            if end - start <= LEAF_SIZE:
                if is_first_pass:
                    initial_leaf[query_indices] = start
                else:
                    query_indices = query_indices[initial_leaf[query_indices] != start]
                nearest.offer(
                    query_indices, self.ids[start:end], self.points[start:end]
                )
                return
            if not is_first_pass:
                nearest.offer(
                    query_indices,
                    self.ids[start : start + 1],
                    self.points[start : start + 1],
                )
            margin = (
                _euclidean_distances(queries[query_indices], self.points[start])
                - self.radii[start]
            )
            inner = (start + 1, _midpoint(start, end))
            outer = (_midpoint(start, end), end)
            for subtree, bound, is_near_side in (
                (inner, margin, margin < 0),
                (outer, -margin, margin >= 0),
            ):
                should_visit = (
                    bound - _DISTANCE_TOLERANCE * self.radii[start]
                ) * relaxation <= nearest.distances[query_indices, -1]
                visit(
                    *subtree,
                    query_indices[is_near_side if is_first_pass else should_visit],
                    is_first_pass
                )

        # The first pass descends directly to each query's leaf, giving the second pass an initial pruning radius.
        for is_first_pass in (True, False):
            visit(0, len(self.ids), np.arange(len(queries)), is_first_pass)
        return nearest


class Nearest:
    """The running top-k neighbours of each query, sorted by distance and then by id. Empty slots hold `NO_ID`."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, count: int):
        self._queries, self._own_ids = queries, query_ids
        self._squares = np.einsum("ij,ij->i", queries, queries)
        self.ids = np.full((len(queries), count), NO_ID)
        self.distances = np.full((len(queries), count), np.inf)
        self.comparisons = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        """Merge candidate points into the top-k neighbours of the given queries.

        A matrix product prefilters the candidates, and exact distances are computed only for those that remain.
        """
        self.comparisons += len(query_indices) * len(ids)
        count = self.ids.shape[1]
        sq_norm_sums = self._squares[query_indices, None] + np.einsum(
            "ij,ij->i", points, points
        )
        approx_sq_distances = sq_norm_sums - 2 * self._queries[query_indices] @ points.T
        sq_cutoffs = self.distances[query_indices, -1] ** 2
        if len(ids) > count:
            sq_cutoffs = np.minimum(
                sq_cutoffs,
                np.partition(
                    approx_sq_distances + _DISTANCE_TOLERANCE * sq_norm_sums,
                    count,
                    axis=1,
                )[:, count],
            )
        mask = (
            approx_sq_distances - _DISTANCE_TOLERANCE * sq_norm_sums
            <= sq_cutoffs[:, None]
        ) & (self._own_ids[query_indices, None] != ids)
        rows, columns = np.nonzero(mask)
        pair_queries = query_indices[rows]
        updated_queries = np.sort(query_indices[mask.any(axis=1)])
        all_query_indices = np.concatenate(
            [np.repeat(updated_queries, count), pair_queries]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        distances = np.concatenate(
            [
                self.distances[updated_queries].ravel(),
                _euclidean_distances(self._queries[pair_queries], points[columns]),
            ]
        )
        order = np.lexsort((all_ids, distances, all_query_indices))
        top_k = order[
            np.searchsorted(all_query_indices[order], updated_queries)[:, None]
            + np.arange(count)
        ]
        self.ids[updated_queries], self.distances[updated_queries] = (
            all_ids[top_k],
            distances[top_k],
        )


def _midpoint(start: int, end: int) -> int:
    return (start + end + 1) // 2


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))
