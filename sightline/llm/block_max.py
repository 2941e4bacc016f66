"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sightline.llm.batches import concat_ranges

# Round dot products to this precision so that equal scores tie regardless of summation order.
_DECIMAL_PLACES = 12
_INITIAL_BLOCKS = 3
# Terms found in at least 1 / _DENSE_FROM_ONE_IN of the vectors are stored as dense rows and scored by matrix
# multiplication. Dense storage is capped at _DENSE_ROOM times the total number of postings.
_DENSE_FROM_ONE_IN, _DENSE_ROOM = 16, 4


class SparseVector(NamedTuple):
    """A sparse vector with positive ``weights`` for distinct, zero-based term IDs in ``terms``."""

    terms: np.ndarray
    weights: np.ndarray


class _QueryBatch(NamedTuple):
    """A batch of queries: a weight matrix for dense terms and (query, cell, weight) entries for sparse terms."""

    dense: np.ndarray
    query: np.ndarray
    cell: np.ndarray
    weight: np.ndarray


def _to_coo(
    vectors: Sequence[SparseVector],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(len(vectors)),
        np.array([len(vector.terms) for vector in vectors], int),
    )
    terms = np.concatenate([np.empty(0, int), *(vector.terms for vector in vectors)])
    return (
        rows,
        terms,
        np.concatenate([np.empty(0), *(vector.weights for vector in vectors)]),
    )


def _coo_to_dense(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return (
        np.bincount(rows * shape[1] + columns, values, shape[0] * shape[1])
        .astype(float, copy=False)
        .reshape(shape)
    )


class BlockMaxIndex:
    """An inverted index with posting lists split into cells, one per block of vectors, that store their max weight.

    The maxima give an upper bound on the score of any vector in a block. A search scans the blocks with the
    highest bounds first, then only those that can still improve the results. Bounds are tightest when similar
    vectors are adjacent in the input.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 256
    ):
        self._block_size = block_size
        self._blocks = max(-(-len(vectors) // block_size), 1)
        rows, terms, weights = _to_coo(vectors)
        doc_freqs = np.bincount(terms, minlength=term_count)
        dense_terms = np.argsort(-doc_freqs, kind="stable")[
            : _DENSE_ROOM * len(terms) // (self._blocks * block_size)
        ]
        dense_terms = dense_terms[
            doc_freqs[dense_terms] * _DENSE_FROM_ONE_IN >= len(vectors)
        ]
        self._dense_row = np.full(term_count, -1, np.int32)
        self._dense_row[dense_terms] = np.arange(len(dense_terms))
        is_dense = self._dense_row[terms] >= 0
        block, offset = np.divmod(rows, block_size)
        self._dense = np.zeros((self._blocks, len(dense_terms), block_size))
        self._dense[
            block[is_dense], self._dense_row[terms[is_dense]], offset[is_dense]
        ] = weights[is_dense]
        self._dense_max = self._dense.max(axis=2).T

        sparse_idx = np.flatnonzero(~is_dense)[
            np.argsort(terms[~is_dense], kind="stable")
        ]
        self._rows = rows[sparse_idx].astype(np.int32)
        self._weights = weights[sparse_idx]
        cell_starts = np.flatnonzero(
            np.diff(terms[sparse_idx] * self._blocks + block[sparse_idx], prepend=-1)
        )
        self._first_cell = np.searchsorted(
            terms[sparse_idx[cell_starts]], np.arange(term_count + 1)
        ).astype(np.int32)
        self._first_posting = np.append(cell_starts, len(sparse_idx)).astype(np.int32)
        self._cell_block = block[sparse_idx[cell_starts]].astype(np.int32)
        self._cell_max = np.maximum.reduceat(self._weights, cell_starts)

    def _look_up(self, vectors: Sequence[SparseVector]) -> _QueryBatch:
        rows, terms, weights = _to_coo(vectors)
        dense = np.zeros((len(vectors), len(self._dense_max)))
        is_dense = self._dense_row[terms] >= 0
        dense[rows[is_dense], self._dense_row[terms[is_dense]]] = weights[is_dense]
        n_cells = self._first_cell[terms + 1] - self._first_cell[terms]
        return _QueryBatch(
            dense,
            rows.repeat(n_cells),
            concat_ranges(self._first_cell[terms], n_cells),
            weights.repeat(n_cells),
        )

    def _products(self, queries: _QueryBatch, block_mask: np.ndarray) -> np.ndarray:
        """Return each query's dot products with the vectors in blocks selected by ``block_mask``, and 0 elsewhere."""
        is_selected = block_mask[queries.query, self._cell_block[queries.cell]]
        query, cell, weight = (values[is_selected] for values in queries[1:])
        counts = self._first_posting[cell + 1] - self._first_posting[cell]
        postings = concat_ranges(self._first_posting[cell], counts)
        shape = (len(block_mask), self._blocks * self._block_size)
        term_scores = weight.repeat(counts) * self._weights[postings]
        scores = _coo_to_dense(
            query.repeat(counts), self._rows[postings], term_scores, shape
        )
        block_scores = scores.reshape(len(block_mask), self._blocks, -1)
        for block in np.flatnonzero(block_mask.any(axis=0)):
            block_scores[block_mask[:, block], block] += (
                queries.dense[block_mask[:, block]] @ self._dense[block]
            )
        return scores

    def nearest(
        self, vectors: Sequence[SparseVector], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top ``count`` vectors by positive dot product for each query.

        Results are sorted by descending score, with ties broken by input order.
        """

        def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
            return (
                np.partition(values, -k)[:, -k, None]
                if k <= values.shape[1]
                else np.zeros((len(values), 1))
            )

        queries = self._look_up(vectors)
        shape = (len(vectors), self._blocks)
        cell_bounds = queries.weight * self._cell_max[queries.cell]
        bounds = (
            _coo_to_dense(
                queries.query, self._cell_block[queries.cell], cell_bounds, shape
            )
            + queries.dense @ self._dense_max
        )
        initial_mask = (bounds > 0) & (
            bounds >= kth_largest(bounds, _INITIAL_BLOCKS + count // self._block_size)
        )
        scores = self._products(queries, initial_mask)
        candidate_mask = (bounds > 0) & (
            bounds + 10.0**-_DECIMAL_PLACES >= kth_largest(scores, count)
        )
        scores = (
            scores + self._products(queries, candidate_mask & ~initial_mask)
        ).round(_DECIMAL_PLACES)
        results = []
        for query_scores, (threshold,) in zip(scores, kth_largest(scores, count)):
            rows = np.flatnonzero(
                query_scores >= threshold if threshold else query_scores
            )
            top_k = rows[np.argsort(-query_scores[rows], kind="stable")[:count]]
            results.append((top_k, query_scores[top_k]))
        return results
