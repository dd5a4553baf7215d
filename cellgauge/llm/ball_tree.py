"""A ball tree for exact maximum inner product search, based on Ram and Gray (2012)."""

import heapq
import itertools

import numpy as np

from cellgauge.llm.arrays import concat_ranges, find_runs

NO_SCORE = np.iinfo(np.int64).min
LEAF_SIZE = 512

# Relative margin added to the floating-point bounds so that rounding never prunes a valid result.
_EPSILON = 1e-9
_FLOAT_EXACT_LIMIT = 2.0**52


class TopK:
    """The running top `k` matches for each query, ordered by score descending, then id ascending.

    A candidate must beat the query's threshold, (`floor_score`, `floor_id`). The threshold starts at
    the kth match from other shards, or at `NO_SCORE`, and rises whenever `k` better matches are known.
    """

    def __init__(self, k: int, floor_score: np.ndarray, floor_id: np.ndarray):
        self.k = k
        self.floor_score = floor_score.copy()
        self.floor_id = floor_id.copy()
        self.scores = np.full((len(floor_score), k), NO_SCORE)
        self.ids = np.zeros((len(floor_score), k), np.int64)

    def admits(
        self, query_idx: np.ndarray, score: np.ndarray, match_id: np.ndarray | int
    ) -> np.ndarray:
        threshold = self.floor_score[query_idx]
        return (score > threshold) | (score == threshold) & (
            match_id < self.floor_id[query_idx]
        )

    def offer(
        self, query_idx: np.ndarray, score: np.ndarray, match_id: np.ndarray
    ) -> None:
        is_better = self.admits(query_idx, score, match_id)
        updated_queries = np.unique(query_idx[is_better])
        query_idx = np.concatenate(
            [query_idx[is_better], np.repeat(updated_queries, self.k)]
        )
        score = np.concatenate([score[is_better], self.scores[updated_queries].ravel()])
        match_id = np.concatenate(
            [match_id[is_better], self.ids[updated_queries].ravel()]
        )
        order = np.lexsort([match_id, ~score, query_idx])
        top_idx = order[
            concat_ranges(
                find_runs(query_idx[order])[0], np.full(len(updated_queries), self.k)
            )
        ].reshape(-1, self.k)
        self.scores[updated_queries], self.ids[updated_queries] = (
            score[top_idx],
            match_id[top_idx],
        )
        full_queries = updated_queries[self.scores[updated_queries, -1] != NO_SCORE]
        self.floor_score[full_queries], self.floor_id[full_queries] = (
            self.scores[full_queries, -1],
            self.ids[full_queries, -1],
        )


class Ball:
    """A ball tree node over integer vectors, split recursively until each leaf holds at most `leaf_size`."""

    def __init__(
        self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self.centre = vectors.mean(axis=0)
        self.smallest_id = ids.min()
        centre_distances = _distances(vectors, self.centre)
        self.longest = np.linalg.norm(self.centre) + centre_distances.max()
        self.radius = centre_distances.max() + _EPSILON * self.longest
        if len(ids) <= leaf_size:
            self.children = []
            self.vectors = vectors
            self.ids = ids
            return
        pivot = vectors[centre_distances.argmax()].astype(np.float64)
        split_axis = vectors[_distances(vectors, pivot).argmax()] - pivot
        # Split identical vectors by id, so that nodes whose ids lose every tie-break can be pruned.
        halves = np.array_split(np.lexsort([ids, vectors @ split_axis]), 2)
        self.children = [Ball(vectors[half], ids[half], leaf_size) for half in halves]

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, top_k: TopK
    ) -> int:
        """Update `top_k` with each query's candidate matches, excluding self-matches by `query_ids`.

        All queries traverse the tree as one batch, best-first by highest upper bound. A node is pruned
        for a query if its bound cannot beat the threshold. Returns the number of inner products computed.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        heap = []
        tie_breaker = itertools.count()
        n_products = 0

        def enqueue(node: Ball, active: np.ndarray) -> None:
            upper_bound = np.floor(
                float_queries[active] @ node.centre + norms[active] * node.radius
            )
            upper_bound = np.minimum(upper_bound, 2.0**62).astype(np.int64)
            heapq.heappush(
                heap, (-upper_bound.max(), next(tie_breaker), node, active, upper_bound)
            )

        enqueue(self, np.arange(len(queries)))
        while heap:
            *_, node, active, upper_bound = heapq.heappop(heap)
            active = active[top_k.admits(active, upper_bound, node.smallest_id)]
            if not len(active):
                continue
            for child in node.children:
                enqueue(child, active)
            if not node.children:
                is_float_exact = norms.max() * node.longest < _FLOAT_EXACT_LIMIT
                scores = (
                    (float_queries if is_float_exact else queries)[active]
                    @ node.vectors.T
                ).astype(np.int64)
                if query_ids is not None:
                    scores[query_ids[active, None] == node.ids] = NO_SCORE
                row, column = np.nonzero(
                    scores >= np.maximum(top_k.floor_score[active, None], NO_SCORE + 1)
                )
                top_k.offer(active[row], scores[row, column], node.ids[column])
                n_products += scores.size
        return n_products


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = vectors - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
