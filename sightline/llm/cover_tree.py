"""Cover trees over a block of integer vectors, with dual-tree maximum inner product search.

Each node has one of its vectors as its centre and a radius that covers the rest (Beygelzimer, Kakade and
Langford, 2006). The centres and radii of two nodes bound the inner product of any two vectors in their subtrees,
so a node pair is pruned if that bound is below the lowest kth-best score of its queries (Curtin and Ram, 2014).
"""

import io
from typing import NamedTuple

import numpy as np

from sightline.llm.batches import concat_ranges

NO_SCORE = np.iinfo(np.int64).min
# Bounds are padded by this fraction of the maximum possible product, which far exceeds any rounding error.
TOLERANCE = 1e-9
# Children are added until they cover their parent's vectors at half its radius. In high dimensions that would
# make every vector a child, so the fan-out is capped and the next level continues from the radius reached.
_MAX_CHILDREN = 16
_EXACT_DOUBLE_LIMIT = 2.0**52


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _partition_by_centres(
    offsets: np.ndarray, distances: np.ndarray, max_centres: int
) -> list[np.ndarray]:
    """Cluster vectors, given as offsets from the first, by farthest-first traversal. Groups start with their centre."""
    sq_norms = distances**2
    target_sq_radius = distances.max() ** 2 / 4
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), int)
    centres = [0]
    while (
        len(centres) < max_centres
        and min_sq_dists[farthest := min_sq_dists.argmax()] > target_sq_radius
    ):
        new_sq_dists = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        assignments[new_sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
        centres.append(farthest)
    assignments[centres] = -1
    return [
        np.append(centre, np.flatnonzero(assignments == child))
        for child, centre in enumerate(centres)
    ]


class CoverTree(NamedTuple):
    """Vectors and their ``labels``, ordered so that each node is a contiguous range starting with its centre.

    Node 0 is the root. A node's first child has the same centre, and its children are numbered consecutively.
    """

    vectors: np.ndarray
    labels: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, labels: np.ndarray, leaf_size: int
    ) -> "CoverTree":
        """Index one or more vectors. A leaf holds up to ``leaf_size`` vectors, or any number of identical ones."""
        points = vectors.astype(float)
        order = np.arange(len(vectors))
        first = [0]
        size = [len(vectors)]
        radius = []
        first_child = []
        children = []
        while (node := len(radius)) < len(first):
            members = order[first[node] : first[node] + size[node]]
            groups = []
            offsets = points[members] - points[members[0]]
            distances = _row_norms(offsets)
            radius.append(distances.max())
            if len(members) > leaf_size and radius[node] > 0:
                groups = _partition_by_centres(
                    offsets,
                    distances,
                    min(_MAX_CHILDREN, 2 * len(members) // leaf_size),
                )
                members[:] = members[np.concatenate(groups)]
            first_child.append(len(first))
            children.append(len(groups))
            for i, group in enumerate(groups):
                first.append(first[-1] + size[-1] if i else first[node])
                size.append(len(group))
        min_dtype = np.min_scalar_type(min(int(vectors.min()), -1 - int(vectors.max())))
        node_arrays = map(np.array, (first, size, radius, first_child, children))
        return cls(vectors[order].astype(min_dtype), labels[order], *node_arrays)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        stream = io.BytesIO()
        np.savez(stream, **self._asdict())
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def children_of(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def centres(self) -> np.ndarray:
        """Return the centre of each node."""
        return self.vectors[self.first].astype(float)

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Route each vector to a leaf by following the nearest child, and return that leaf's start position."""
        points = vectors.astype(float)
        centres = self.centres()
        positions = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            positions[rows] = self.first[node]
            if len(rows) and len(children := self.children_of([node])):
                nearest = (
                    _row_norms(centres[children]) ** 2
                    - 2 * points[rows] @ centres[children].T
                ).argmin(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return positions


class TopKSearch:
    """Track the top ``count`` labels for each vector in a query tree across all visited data trees.

    ``floors`` are known lower bounds on each query's result scores. Ties are broken by the smaller label.
    """

    def __init__(
        self, queries: CoverTree, count: int, floors: np.ndarray | None = None
    ):
        self.queries = queries
        self.scores = np.full((len(queries.vectors), count), NO_SCORE)
        self.labels = np.zeros_like(self.scores)
        self.floors = self.scores[:, 0].copy() if floors is None else floors.copy()
        self.products = 0
        self._points = queries.vectors.astype(float)
        self._centres = queries.centres()
        self._norms = _row_norms(self._centres)

    def visit(self, data: CoverTree) -> None:
        """Traverse the query and data trees together, scoring only the leaf pairs that cannot be pruned."""
        centres = data.centres()
        stack = [(0, np.zeros(1, int))]
        while stack:
            node, query_nodes = stack.pop()
            children = data.children_of([node])
            query_nodes = self._survivors(
                query_nodes,
                centres[node],
                data.radius[node],
                to_leaves=not len(children),
            )
            if len(query_nodes) and len(children):
                priorities = (self._centres[query_nodes] @ centres[children].T).max(
                    axis=0
                )
                stack += [
                    (child, query_nodes) for child in children[np.argsort(priorities)]
                ]
            elif len(query_nodes):
                leaf = slice(data.first[node], data.first[node] + data.size[node])
                self._score(
                    self._members(query_nodes), data.vectors[leaf], data.labels[leaf]
                )

    def _members(self, query_nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.queries.first[query_nodes], self.queries.size[query_nodes]
        )

    def _survivors(
        self,
        query_nodes: np.ndarray,
        centre: np.ndarray,
        radius: float,
        to_leaves: bool,
    ) -> np.ndarray:
        """Prune query nodes against a data node, expanding those with a larger radius (or all, if ``to_leaves``)."""
        queries = self.queries
        norm = np.linalg.norm(centre)
        candidates = []
        while len(query_nodes):
            sizes = queries.size[query_nodes]
            radii = queries.radius[query_nodes]
            thresholds = np.minimum.reduceat(
                self.floors[self._members(query_nodes)], np.cumsum(sizes) - sizes
            )
            max_products = (self._norms[query_nodes] + radii) * (norm + radius)
            bounds = (
                self._centres[query_nodes] @ centre
                + (1 + TOLERANCE) * max_products
                - self._norms[query_nodes] * norm
            )
            is_candidate = np.maximum(bounds, NO_SCORE) >= thresholds
            should_expand = (queries.children[query_nodes] > 0) & (
                to_leaves | (radii > radius)
            )
            candidates.append(query_nodes[is_candidate & ~should_expand])
            query_nodes = queries.children_of(query_nodes[is_candidate & should_expand])
        return np.concatenate(candidates)

    def _score(self, rows: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        count = self.scores.shape[1]
        if len(vectors) > count and (vectors == vectors[0]).all():
            vectors = vectors[:count]
            labels = np.sort(labels)[:count]
        data_points = vectors.astype(float)
        query_points = self._points[rows]
        if (
            _row_norms(query_points).max() * _row_norms(data_points).max()
            < _EXACT_DOUBLE_LIMIT
        ):
            scores = (query_points @ data_points.T).astype(np.int64)
        else:
            exact_scores = (
                self.queries.vectors[rows].astype(object) @ vectors.astype(object).T
            )
            scores = exact_scores.clip(NO_SCORE + 1, -NO_SCORE - 1).astype(np.int64)
        self.products += scores.size
        can_improve = scores.max(axis=1) >= self.floors[rows]
        rows = rows[can_improve]
        scores = np.hstack([self.scores[rows], scores[can_improve]])
        labels = np.hstack([self.labels[rows], np.tile(labels, (len(rows), 1))])
        top_k = np.lexsort((labels, ~scores))[:, :count]
        self.scores[rows], self.labels[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(labels, top_k, 1)
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])
