"""Find the best corpus rows of a query exactly while scoring only a few of them.

Corpus rows with the same strongest feature are laid side by side and cut into small blocks.
For every feature a block keeps its largest normalised weight, so a query's product with these
weights is an upper bound for every row of the block. The most promising blocks are scored
first; what the k-th best row reaches there rules out all blocks whose bound is lower. Rounding
and ties go as in the full comparison: a block stays open if a row in it could tie.
"""

from __future__ import annotations

import numpy as np

BLOCK_ROWS = 8
#: Numbers that one step of a search holds at once.
STEP_CELLS = 2_000_000
#: Bounds beyond so many numbers (about 190 MB) are not built.
MOST_CELLS = 24_000_000
ROUND_SCALE = 1e9


class BoundedCorpus:
    """Weighted corpus rows in blocks, with upper bounds per feature and block.

    ``ids`` ascend; row i has the postings ``offsets[i]`` to ``offsets[i + 1]``. Features below
    ``word_width`` are words.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, feat: np.ndarray, weight: np.ndarray, norms: np.ndarray, width: int, word_width: int) -> None:
        sizes, n = np.diff(offsets), len(ids)
        used, local = np.unique(feat, return_inverse=True)
        self.place = np.full(width, -1, np.int32)
        self.place[used] = np.arange(len(used))
        self.words = int(np.searchsorted(used, word_width))
        strongest = np.full(n, -1)
        row = np.repeat(np.arange(n), sizes)
        by_weight = np.lexsort((weight, row))
        strongest[sizes > 0] = feat[by_weight[offsets[1:][sizes > 0] - 1]]
        order = np.argsort(strongest, kind="stable")
        self.row, self.norms, self.n = order, norms[order], n
        self.sizes = sizes[order]
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        moved = np.repeat(offsets[:-1][order] - self.offsets[:-1], self.sizes) + np.arange(len(feat))
        self.feat, self.weight = local[moved].astype(np.int32), weight[moved]
        own = np.repeat(np.arange(n), self.sizes)
        self.blocks = -(-n // BLOCK_ROWS)
        self.bounds = np.zeros((len(used), self.blocks))
        np.maximum.at(self.bounds, (self.feat, own // BLOCK_ROWS), self.weight / self.norms[own])
        self.ids = ids[order]

    @staticmethod
    def fits(feat: np.ndarray, rows: int) -> bool:
        """Whether the bounds of such postings are small enough to build."""
        return len(np.unique(feat)) * (rows // BLOCK_ROWS + 1) <= MOST_CELLS

    def _bounds_of(self, n: int, rows: np.ndarray, place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Upper bounds of every query's product with every block."""
        out, at = np.zeros((n, self.blocks)), np.searchsorted(rows, np.arange(n + 1))
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if a < b:
                np.dot(weight[a:b], self.bounds[place[a:b]], out[i])
        return out

    def _scores(self, dense: np.ndarray, query: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries and rows of the given pairs of query and block, their products, and whether they share a word."""
        query, row = np.repeat(query, BLOCK_ROWS), (block[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
        query, row = query[row < self.n], row[row < self.n]
        sizes = self.sizes[row]
        dots, shared = np.zeros(len(row)), np.zeros(len(row), bool)
        filled = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[filled])
        if len(filled):
            own = sizes[filled]
            at = np.repeat(self.offsets[row[filled]] - ends + own, own) + np.arange(ends[-1])
            feat = self.feat[at]
            parts = dense[np.repeat(query[filled], own), feat] * self.weight[at]
            dots[filled] = np.add.reduceat(parts, ends - own)
            shared[filled] = np.logical_or.reduceat((parts > 0) & (feat < self.words), ends - own)
        return query, row, dots, shared

    def search(self, n: int, rows: np.ndarray, feat: np.ndarray, weight: np.ndarray, k: int | None, least: float, self_ids: np.ndarray | None = None, only_greater: bool = False, share_word: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """``query, row, similarity`` of the best corpus rows of ``n`` queries, and how many pairs were scored.

        Query i has the features where ``rows`` is i. Corpus rows must reach the rounded score
        ``least``; of these a query gets the first ``k``, or all, by falling rounded similarity
        and then by id. A query's own ``self_ids`` is left out, or with ``only_greater`` every
        id up to it; with ``share_word`` so are rows without a word of the query.
        """
        step = max(1, STEP_CELLS // max(len(self.bounds), self.blocks, 1))
        cuts = np.searchsorted(rows, np.arange(0, n + step, step))
        found, scored = [], 0
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            first, stop = i * step, min(n, (i + 1) * step)
            own = None if self_ids is None else self_ids[first:stop]
            query, row, similarity, pairs = self._search(stop - first, rows[a:b] - first, feat[a:b], weight[a:b], k, least, own, only_greater, share_word)
            found.append((query + first, row, similarity))
            scored += pairs
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return *(np.concatenate(part) for part in zip(empty, *found)), scored

    def _search(self, n, rows, feat, weight, k, least, self_ids, only_greater, share_word):
        norms = np.sqrt(np.bincount(rows, weight * weight, n))
        place = self.place[feat]
        rows, place, weight = (part[place >= 0] for part in (rows, place, weight))
        dense = np.zeros((n, len(self.bounds)))
        dense[rows, place] = weight
        scale = np.divide(ROUND_SCALE, norms, out=np.zeros(n), where=norms > 0)
        # A hundredth of a step covers what sums in another order may differ by.
        bound = np.floor(self._bounds_of(n, rows, place, weight) * scale[:, None] + 0.51)
        if share_word:
            words = place < self.words
            bound[self._bounds_of(n, rows[words], place[words], weight[words]) <= 0] = -np.inf
        least = np.full(n, least)
        found, scored = [], 0

        def score(query: np.ndarray, block: np.ndarray) -> int:
            query, row, dots, shared = self._scores(dense, query, block)
            norm = norms[query] * self.norms[row]
            similarity = np.divide(dots, norm, out=np.zeros(len(row)), where=norm > 0)
            rounded = np.floor(similarity * ROUND_SCALE + 0.5)
            keep = rounded >= least[query]
            if self_ids is not None:
                keep &= self.ids[row] > self_ids[query] if only_greater else self.ids[row] != self_ids[query]
            if share_word:
                keep &= shared
            found.append((query[keep], self.row[row[keep]], rounded[keep], similarity[keep]))
            return len(row)

        if k is not None and (first := k) < self.blocks:
            best = np.argpartition(-bound, first - 1, axis=1)[:, :first]
            query, block = np.repeat(np.arange(n), first), best.ravel()
            hopeful = bound[query, block] >= least[query]
            scored += score(query[hopeful], block[hopeful])
            bound[query, block] = -np.inf
            query, _, rounded, _ = found[0]
            order = np.lexsort((-rounded, query))
            counts = np.bincount(query, minlength=n)
            full = np.flatnonzero(counts >= k)
            least[full] = np.maximum(least[full], rounded[order[(np.cumsum(counts) - counts)[full] + k - 1]])
        # Rows are added in pieces that keep memory within bounds.
        query, block = np.nonzero((bound >= least[:, None]) & (bound > -np.inf))
        most = max(1, int(STEP_CELLS * self.blocks // max(1, len(self.feat))))
        for start in range(0, len(query), most):
            scored += score(query[start : start + most], block[start : start + most])
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), scored
        query, row, rounded, similarity = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((row, -rounded, query))
        query, row, similarity = query[order], row[order], similarity[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < (k or len(query) + 1)
        return query[first], row[first], similarity[first], scored
