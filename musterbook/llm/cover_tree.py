"""Cover trees over one block of vectors, with dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and
the pruning bound follows Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import numpy as np

from musterbook.llm.arrays import concat_ranges

# The factor by which covering radii shrink from one level to the next.
BASE = 1.3
# A node with at most this many points stores each point as a leaf child.
LEAF_POINTS = 16
# Maximum number of sibling leaf queries traversed in one batch.
QUERY_GROUP = 32

_SCORES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_INT64_MAX = np.iinfo(np.int64).max
_NO_SCORE = -_INT64_MAX - 1


class CoverTree:
    """A hierarchy of bounding balls. Node 0 is the root, and a node's first child shares its centre."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.norms = np.linalg.norm(points, axis=1)
        self.members = [np.arange(len(points))]
        radii, fanouts = [], []
        for members in self.members:
            radius, children = self._cover(members)
            radii.append(radius)
            fanouts.append(len(children))
            self.members.extend(children)
        self.centre = np.array([members[0] for members in self.members])
        self.radius = np.array(radii)
        self.fanout = np.array(fanouts)
        self.first_child = 1 + np.cumsum(self.fanout) - self.fanout

    def children(self, nodes: np.ndarray, skip: int = 0) -> np.ndarray:
        """Return the children of ``nodes``, omitting the first ``skip`` children of each node."""
        return concat_ranges(self.first_child[nodes] + skip, self.fanout[nodes] - skip)

    def _cover(self, members: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Return the radius around the first member and a greedy cover of smaller balls with separated centres."""
        if len(members) == 1:
            return 0.0, []
        centred = self.points[members] - self.points[members[0]]
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        radius = float(np.sqrt(sq_norms.max()))
        if len(members) <= LEAF_POINTS or radius == 0:
            return radius, list(members[:, None])
        balls, uncovered = [], np.ones(len(members), bool)
        for centre in range(len(members)):
            if uncovered[centre]:
                sq_distances = (
                    sq_norms[centre:]
                    + sq_norms[centre]
                    - 2 * (centred[centre:] @ centred[centre])
                )
                covered = centre + np.flatnonzero(
                    uncovered[centre:] & (sq_distances <= (radius / BASE) ** 2)
                )
                uncovered[covered] = False
                balls.append(members[covered])
        return radius, balls


class DualTreeSearch:
    """Top-``k`` inner product search over integer-valued vectors. Rows with the query's own id are excluded."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        row_ids: np.ndarray,
        rows: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = CoverTree(queries)
        self.row_ids, self.rows = row_ids, CoverTree(rows)
        self.best_scores = np.full((len(queries), k), _NO_SCORE)
        self.best_ids = np.full((len(queries), k), _INT64_MAX)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, row id and score of every result."""
        self._score(self.queries.members[0], self.rows.centre[:1])
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            frontier = self._descend(np.array([node]), frontier)
            children = self.queries.children(np.array([node]))
            is_leaf = self.queries.fanout[children] == 0
            for start in range(0, is_leaf.sum(), QUERY_GROUP):
                self._descend(children[is_leaf][start : start + QUERY_GROUP], frontier)
            stack.extend(
                (child, frontier) for child in children[~is_leaf] if len(frontier)
            )
        query, rank = np.nonzero(self.best_scores != _NO_SCORE)
        return (
            self.query_ids[query],
            self.best_ids[query, rank],
            self.best_scores[query, rank],
        )

    def _descend(self, nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Prune and expand row nodes until all have a smaller radius than the largest of the query ``nodes``.

        Every centre in ``frontier`` has already been scored against these queries, so only new centres are scored.
        """
        members = np.concatenate([self.queries.members[node] for node in nodes])
        while True:
            frontier = frontier[self.rows.fanout[frontier] > 0]
            frontier = frontier[self._promising(nodes, frontier)]
            to_expand = self.rows.radius[frontier] >= self.queries.radius[nodes].max()
            if not to_expand.any():
                return frontier
            self._score(
                members,
                self.rows.centre[self.rows.children(frontier[to_expand], skip=1)],
            )
            frontier = np.concatenate(
                [frontier[~to_expand], self.rows.children(frontier[to_expand])]
            )

    def _promising(self, nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Return a mask of row nodes whose upper bound reaches the lowest k-th score of at least one query node."""
        queries, rows = self.queries, self.rows
        query = queries.centre[nodes]
        row = rows.centre[frontier]
        norm_bound = np.outer(
            queries.norms[query] + queries.radius[nodes],
            rows.norms[row] + rows.radius[frontier],
        )
        slack = norm_bound * (1 + _ROUNDING_TOLERANCE) - np.outer(
            queries.norms[query], rows.norms[row]
        )
        upper_bound = np.maximum(
            queries.points[query] @ rows.points[row].T + slack, -_INT64_MAX
        )
        thresholds = np.array(
            [self.best_scores[queries.members[node], -1].min() for node in nodes]
        )
        return (upper_bound >= thresholds[:, None]).any(axis=0)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score every (query, row) pair exactly and merge the results into the running top k."""
        self.pairs_scored += len(queries) * len(rows)
        k = self.best_scores.shape[1]
        for batch in np.array_split(
            rows, min(len(rows), 1 + len(queries) * len(rows) // _SCORES_PER_BATCH)
        ):
            batch_scores = self._products(queries, batch)
            batch_scores[self.query_ids[queries, None] == self.row_ids[batch]] = (
                _NO_SCORE
            )
            scores = np.hstack([self.best_scores[queries], batch_scores])
            ids = np.hstack(
                [
                    self.best_ids[queries],
                    np.broadcast_to(self.row_ids[batch], batch_scores.shape),
                ]
            )
            query, column = np.nonzero(
                scores >= np.partition(scores, -k, axis=1)[:, -k, None]
            )
            scores = scores[query, column]
            ids = ids[query, column]
            order = np.lexsort((ids, ~scores, query))
            top_k = order[
                np.searchsorted(query, np.arange(len(queries)))[:, None] + np.arange(k)
            ]
            self.best_scores[queries], self.best_ids[queries] = (
                scores[top_k],
                ids[top_k],
            )

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using float64 if every partial sum fits and Python integers otherwise."""
        left = self.queries.points[queries]
        right = self.rows.points[rows].T
        if self.queries.norms[queries].max() * self.rows.norms[rows].max() < 2**52:
            return (left @ right).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return np.clip(
            to_python_int(left) @ to_python_int(right), -_INT64_MAX, _INT64_MAX
        ).astype(np.int64)
