import numpy as np
import pytest

from faqlens.operators.block_bounds import BoundedCorpus
from faqlens.plans.retrieval import scoring_effort


def sparse_rows(rng, n, width):
    """Random sparse rows with few different weights, so that many products tie."""
    dense = rng.choice([0.0, 0.0, 0.0, 1.0, 1.5], (n, width))
    dense[rng.random(n) < 0.1] = 0
    row, feat = np.nonzero(dense)
    return dense, row, feat, dense[row, feat]


def brute_force(corpus, query, ids, self_id, k, least, greater, word_width):
    out = []
    for row, own in enumerate(corpus):
        norm = np.sqrt(own @ own) * np.sqrt(query @ query)
        rounded = np.floor((own @ query / norm if norm else 0.0) * 1e9 + 0.5)
        allowed = self_id is None or (ids[row] > self_id if greater else ids[row] != self_id)
        if allowed and rounded >= least and (word_width is None or (own * query)[:word_width].any()):
            out.append((-rounded, row))
    return [row for _, row in sorted(out)[:k]]


@pytest.mark.parametrize("k, least, filters", [(1, -np.inf, {}), (3, -np.inf, {}), (200, -np.inf, {}), (None, 6e8, {}), (2, 3e8, {"self": True}), (None, 5e8, {"self": True, "only_greater": True}), (2, -np.inf, {"share_word": True})])
def test_search_equals_the_full_comparison(k, least, filters):
    rng = np.random.default_rng(8)
    for n, width in ((1, 3), (7, 4), (90, 12), (300, 40)):
        corpus, row, feat, weight = sparse_rows(rng, n, width)
        queries, q_row, q_feat, q_weight = sparse_rows(rng, 60, width)
        ids = np.arange(n) * 3
        bounded = BoundedCorpus(ids, np.searchsorted(row, np.arange(n + 1)), feat, weight, np.sqrt((corpus**2).sum(1)), width, width // 2)
        own = rng.choice(ids, 60) if "self" in filters else None
        flags = {name: value for name, value in filters.items() if name != "self"}
        query, found, similarity, scored = bounded.search(60, q_row, q_feat, q_weight, k, least, own, **flags)
        for i in range(60):
            expected = brute_force(corpus, queries[i], ids, None if own is None else own[i], k, least, "only_greater" in filters, width // 2 if "share_word" in filters else None)
            assert found[query == i].tolist() == expected
        assert scored <= 60 * n


def test_few_pairs_are_scored(spark, sf01):
    rows = {r.k: r for r in scoring_effort(spark, sf01).collect()}
    assert set(rows) == {1, 3} and 0 < rows[1].share < rows[3].share < 0.5
    assert all(r.share == r.n_scored / r.n_pairs for r in rows.values())
