"""Block-max WAND top-k search over one shard, vectorized across queries.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with the blocks of all posting
lists aligned on the same documents. Blocks are processed in order, and each query tracks a threshold: the score of
its k-th best document so far. The original algorithm advances one query's cursors from pivot to pivot; this version
finds all pivots in a block for all queries with a few array operations:

1. Skip the block for a query if the block maxima of its terms sum to less than its threshold.
2. Score the short posting lists. A document is a pivot if its partial score plus the block maxima of the long
   lists reaches the threshold.
3. Add the long lists in single precision for the queries and documents that have pivots. This bounds each score.
4. Compute exact scores only where that bound reaches the threshold, then update the thresholds.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from shoptrail.llm.batches import sizes_to_offsets, concat_ranges, run_offsets

# Round scores so that identical documents tie regardless of summation order.
DECIMALS = 6
# A posting list is long if its term is in more than this fraction of queries, where a matrix product is faster.
LONG_LIST_SHARE = 0.07
MAX_LONG_LISTS = 2_048
# Relative error bound of a single-precision score. It holds because weights are non-negative.
APPROX_ERROR_BOUND = (MAX_LONG_LISTS + 8) * float(np.finfo(np.float32).eps)
PAIRS_PER_STEP = 1 << 15
# Above this fraction of active queries, filtering the rest out of a block's short lists costs more than it saves.
ACTIVE_RATIO_THRESHOLD = 0.6


@dataclass(frozen=True)
class PostingLists:
    """Inverted index from each term to the documents or queries that contain it (``holders``), with weights."""

    terms: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each posting list."""
        return np.diff(self.offsets)

    def postings(self, list_indices: np.ndarray) -> np.ndarray:
        """Return the positions of all postings in the selected lists."""
        return concat_ranges(self.offsets[list_indices], self.sizes[list_indices])

    def matrix(
        self, list_indices: np.ndarray, n_cols: int, dtype: type = np.float64
    ) -> np.ndarray:
        """Return a dense weight matrix with one row per selected list and one column per document or query."""
        positions = self.postings(list_indices)
        matrix = np.zeros(len(list_indices) * n_cols, dtype)
        row_starts = np.repeat(
            np.arange(len(list_indices)) * n_cols, self.sizes[list_indices]
        )
        matrix[row_starts + self.holders[positions]] = self.weights[positions]
        return matrix.reshape(len(list_indices), n_cols)

    def take(self, list_indices: np.ndarray) -> "PostingLists":
        """Return the selected posting lists in the given order."""
        positions = self.postings(list_indices)
        offsets = sizes_to_offsets(self.sizes[list_indices])
        return PostingLists(
            self.terms[list_indices],
            offsets,
            self.holders.take(positions),
            self.weights.take(positions),
        )

    def by_holder(self, n_ids: int) -> "PostingLists":
        """Transpose to one list per document or query, containing the indices of the lists it appeared in."""
        order = np.argsort(self.holders, kind="stable")
        list_indices = np.repeat(np.arange(len(self.terms)), self.sizes)
        offsets = sizes_to_offsets(np.bincount(self.holders, minlength=n_ids))
        return PostingLists(
            np.arange(n_ids),
            offsets,
            list_indices[order].astype(np.int32),
            self.weights[order],
        )

    def held_by(self, mask: np.ndarray) -> "PostingLists":
        """Filter each list to the documents or queries selected by ``mask``."""
        positions = np.flatnonzero(mask.take(self.holders))
        offsets = np.searchsorted(positions, self.offsets)
        return PostingLists(
            self.terms,
            offsets,
            self.holders.take(positions),
            self.weights.take(positions),
        )


class ShardSearch:
    """Tracks the top-k documents for each query across the blocks processed so far.

    ``queries`` must be sorted by term. ``min_scores`` are scores that k documents are known to reach elsewhere, or 0.
    """

    def __init__(self, queries: PostingLists, min_scores: np.ndarray, k: int) -> None:
        self.queries = queries
        self.thresholds = min_scores.copy()
        self.k = k
        self.query = np.empty(0, np.int64)
        self.doc_id = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.evaluated = 0
        frequent_terms = np.argsort(-queries.sizes)[:MAX_LONG_LISTS]
        frequent_terms = frequent_terms[
            queries.sizes[frequent_terms] > LONG_LIST_SHARE * len(min_scores)
        ]
        self.column_of = np.full(len(queries.terms), -1, np.int32)
        self.column_of[frequent_terms] = np.arange(len(frequent_terms))
        self.long_weights = queries.take(frequent_terms).by_holder(len(min_scores))
        self.rough_weights = self.long_weights.matrix(
            np.arange(len(min_scores)), len(frequent_terms), np.float32
        )

    def visit(
        self, doc_ids: np.ndarray, block: PostingLists, block_maxima: np.ndarray
    ) -> None:
        """Score one block and update the top-k results. ``block_maxima`` is the maximum weight in each of its lists."""
        queries = self.queries
        n_queries = len(self.thresholds)
        positions = np.searchsorted(queries.terms, block.terms).clip(
            max=len(queries.terms) - 1
        )
        block_lists = np.flatnonzero(queries.terms[positions] == block.terms)
        block_lists = block_lists[np.argsort(block.sizes[block_lists])]
        query_lists = positions[block_lists]
        is_long = (self.column_of[query_lists] >= 0) & (block.sizes[block_lists] > 1)
        columns = self.column_of[query_lists[is_long]]
        n_long_lists = self.rough_weights.shape[1]

        long_maxima = np.zeros(n_long_lists, np.float32)
        long_maxima[columns] = block_maxima[block_lists[is_long]]
        long_bounds = self.rough_weights @ long_maxima * (1 + APPROX_ERROR_BOUND)
        short_lists = queries.take(query_lists[~is_long])
        short_bounds = np.bincount(
            short_lists.holders,
            short_lists.weights
            * np.repeat(block_maxima[block_lists[~is_long]], short_lists.sizes),
            n_queries,
        )
        min_scores = np.maximum(self.thresholds - 10.0**-DECIMALS, np.finfo(float).tiny)
        is_active = long_bounds + short_bounds >= min_scores
        if not is_active.any():
            return

        scores = np.zeros((n_queries, len(doc_ids)))
        _accumulate_scores(
            scores,
            (
                short_lists
                if is_active.mean() > ACTIVE_RATIO_THRESHOLD
                else short_lists.held_by(is_active)
            ),
            block,
            block_lists[~is_long],
        )
        pivots = scores >= (min_scores - long_bounds)[:, None]
        rows = np.flatnonzero(pivots.any(axis=1))
        docs = np.flatnonzero(pivots.any(axis=0))
        if not len(rows):
            return
        long_lists = np.zeros((n_long_lists, len(doc_ids)))
        long_lists[columns] = block.matrix(block_lists[is_long], len(doc_ids))
        approx_scores = _take_indices(self.rough_weights, rows) @ _take_indices(
            long_lists.astype(np.float32), docs, axis=1
        )
        approx_scores += _take_indices(_take_indices(scores, rows), docs, axis=1)
        candidate_rows, candidate_docs = self._contenders(
            approx_scores, min_scores[rows]
        )
        rows = rows[candidate_rows]
        docs = docs[candidate_docs]
        if len(rows):
            exact_scores = self.long_weights.matrix(rows, n_long_lists) @ _take_indices(
                long_lists, docs, axis=1
            )
            exact_scores += scores[np.ix_(rows, docs)]
            self.evaluated += exact_scores.size
            self._admit(rows, doc_ids[docs], exact_scores, min_scores[rows])

    def _contenders(
        self, approx_scores: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns with a score that may reach ``min_scores`` and rank in its row's top k."""
        cutoffs = (min_scores * (1 - APPROX_ERROR_BOUND)).astype(np.float32)
        rows = np.flatnonzero(approx_scores.max(axis=1) >= cutoffs)
        approx_scores = _take_indices(approx_scores, rows)
        cutoffs = cutoffs[rows]
        rows_over_k = np.flatnonzero(
            np.count_nonzero(approx_scores >= cutoffs[:, None], axis=1) > self.k
        )
        if len(rows_over_k):
            kth_best = np.partition(approx_scores[rows_over_k], -self.k, axis=1)[
                :, -self.k
            ]
            cutoffs[rows_over_k] = np.maximum(
                cutoffs[rows_over_k],
                kth_best * (1 - 2 * APPROX_ERROR_BOUND) - 10.0**-DECIMALS,
            )
        return rows, np.flatnonzero((approx_scores >= cutoffs[:, None]).any(axis=0))

    def _admit(
        self,
        queries: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
        min_scores: np.ndarray,
    ) -> None:
        is_candidate = scores >= min_scores[:, None]
        rows_over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > self.k)
        if len(rows_over_k):
            kth_best = np.partition(scores[rows_over_k], -self.k, axis=1)[:, -self.k]
            is_candidate[rows_over_k] = (
                scores[rows_over_k]
                >= np.maximum(kth_best - 10.0**-DECIMALS, min_scores[rows_over_k])[
                    :, None
                ]
            )
        rows, docs = np.divmod(np.flatnonzero(is_candidate), len(doc_ids))
        query = np.append(self.query, queries[rows])
        doc_id = np.append(self.doc_id, doc_ids[docs])
        score = np.append(self.score, scores[rows, docs].round(DECIMALS))

        needs_rerank = np.isin(query, queries[rows], kind="table")
        order = np.flatnonzero(needs_rerank)
        order = order[np.lexsort((doc_id[order], -score[order], query[order]))]
        sizes = np.diff(run_offsets(query[order]))
        ranks = concat_ranges(np.ones_like(sizes), sizes)
        top_k_indices = np.append(np.flatnonzero(~needs_rerank), order[ranks <= self.k])
        kth_indices = order[ranks == self.k]
        self.query, self.doc_id, self.score = (
            query[top_k_indices],
            doc_id[top_k_indices],
            score[top_k_indices],
        )
        self.thresholds[query[kth_indices]] = np.maximum(
            self.thresholds[query[kth_indices]], score[kth_indices]
        )


def _take_indices(matrix: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Select rows or columns by sorted indices, avoiding a copy when all are selected."""
    return (
        matrix
        if len(indices) == matrix.shape[axis]
        else matrix.take(indices, axis=axis)
    )


def _accumulate_scores(
    scores: np.ndarray,
    queries: PostingLists,
    block: PostingLists,
    list_indices: np.ndarray,
) -> None:
    """Add each term's contribution to the query-document scores, batching adjacent lists of equal length."""
    sizes = block.sizes[list_indices]
    starts = np.repeat(block.offsets[list_indices], queries.sizes)
    row_starts = queries.holders * np.int64(scores.shape[1])
    runs = run_offsets(sizes)
    for size, (run_start, run_end) in zip(
        sizes[runs[:-1]].tolist(), pairwise(queries.offsets[runs].tolist())
    ):
        posting_offsets, chunk_size = (
            np.arange(size)[:, None],
            PAIRS_PER_STEP // size + 1,
        )
        for chunk in (
            slice(start, min(start + chunk_size, run_end))
            for start in range(run_start, run_end, chunk_size)
        ):
            postings = starts[chunk] + posting_offsets
            flat_indices = block.holders.take(postings)
            contributions = block.weights.take(postings)
            flat_indices += row_starts[chunk]
            contributions *= queries.weights[chunk]
            np.add.at(scores.ravel(), flat_indices.ravel(), contributions.ravel())
