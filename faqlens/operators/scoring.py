"""Exact cosine scoring of query vectors against the indexed corpus.

Every query is compared with every eligible corpus row: that is the semantics of the
answer (a message that shares nothing still gets the lowest id at 0.0). Character
features make nearly every pair overlap, so a postings join would emit close to
``queries x corpus x shared features`` rows. Instead the work is a blocked sparse
matrix product computed with NumPy inside Spark tasks:

* **broadcast plan** (corpus postings within ``max_broadcast_postings``, a bound checked
  from the index's own counts): the corpus counts and both IDF arrays are broadcast once
  per executor and queries are scored where they lie with ``mapInArrow`` -- the large
  side never shuffles;
* **block plan** (larger corpora): corpus rows are split into blocks of at most
  ``corpus_block_rows`` and queries into blocks sized from their count; each
  (query block, corpus block) pair meets in one ``cogroup`` group, emits its local
  top-k, and a window merges blocks.

Where only the best rows or those above a threshold are wanted, upper bounds per block of corpus
rows (``block_bounds``) leave most pairs unscored, with the same result. Otherwise scores are formed per sub-batch whose dense size is capped. Memory
per task is bounded whatever the input size. Ranking is by similarity rounded to nine
decimals, descending, then corpus id ascending.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faqlens.operators.block_bounds import BoundedCorpus
from faqlens.operators.index import FaqIndex

CELL_BUDGET = 2_000_000  # dense (query x corpus) or (posting x corpus) cells per step
PAIR_BUDGET = 500_000  # selected pairs that leave a task at once, unless only the best are wanted
DENSE_WIDTH_LIMIT = 8192  # feature spaces up to this width may use a dense corpus block
DENSE_SHARE = 0.35  # ...when matching postings exceed this share of a dense pass
DENSE_CACHE_CELLS = 24_000_000  # per-worker cache of dense corpus blocks (~190 MB)
MAX_BROADCAST_POSTINGS = 4_000_000
CORPUS_BLOCK_ROWS = 20_000
BLOCK_POSTINGS = 2_000_000  # corpus postings per block in the block plan
QUERY_BLOCK_ROWS = 200_000
ROUND_SCALE = 1e9

MODES = ("topk", "positive", "threshold")


@dataclass
class CorpusBlock:
    """Weighted corpus rows in CSR form, sorted by id. Picklable for broadcast."""

    ids: np.ndarray
    offsets: np.ndarray
    feat: np.ndarray
    weight: np.ndarray
    norms: np.ndarray
    width: int
    word_width: int
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def n(self) -> int:
        return len(self.ids)


def _list_parts(arr) -> tuple[np.ndarray, np.ndarray]:
    """(offsets from 0, flat values) of an Arrow list array, honouring slices."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = np.asarray(arr.offsets, dtype=np.int64)
    return offsets - offsets[0], np.asarray(arr.flatten().to_numpy(zero_copy_only=False))


def _struct_counts(arr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, indices, values) of a struct<indices: list, values: list> column."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    idx_list, val_list = arr.flatten()
    off, idx = _list_parts(idx_list)
    _, val = _list_parts(val_list)
    return off, idx.astype(np.int64), val.astype(np.float64)


def weigh_counts(wc, cc, idf_word: np.ndarray, idf_char: np.ndarray):
    """Rows of (row, feature, weight) from the two count columns, zeros dropped.

    Words keep their bucket; characters are shifted by the bucket count.
    """
    n_buckets = len(idf_word)
    w_off, w_idx, w_val = _struct_counts(wc)
    c_off, c_idx, c_val = _struct_counts(cc)
    n = len(w_off) - 1
    rows = np.concatenate(
        [np.repeat(np.arange(n), np.diff(w_off)), np.repeat(np.arange(n), np.diff(c_off))]
    )
    feat = np.concatenate([w_idx, c_idx + n_buckets])
    weight = np.concatenate([w_val * idf_word[w_idx], c_val * idf_char[c_idx]])
    keep = weight != 0.0
    rows, feat, weight = rows[keep], feat[keep], weight[keep]
    order = np.argsort(rows, kind="stable")
    return n, rows[order], feat[order], weight[order]


def corpus_block(ids, wc, cc, idf_word, idf_char) -> CorpusBlock:
    n, rows, feat, weight = weigh_counts(wc, cc, idf_word, idf_char)
    ids = np.asarray(ids, dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    rows = rank[rows]
    o2 = np.argsort(rows, kind="stable")
    rows, feat, weight = rows[o2], feat[o2], weight[o2]
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(np.bincount(rows, minlength=n), out=offsets[1:])
    norms = np.sqrt(np.bincount(rows, weights=weight * weight, minlength=n))
    n_buckets = len(idf_word)
    return CorpusBlock(ids[order], offsets, feat, weight, norms, 2 * n_buckets, n_buckets)


# ---------------------------------------------------------------- dot products

_DENSE_CACHE: dict[tuple[str, int], np.ndarray] = {}


def _cache_put(key, arr: np.ndarray) -> None:
    """Keep derived corpus arrays per worker; start over when the budget is exceeded."""
    if sum(v.size for v in _DENSE_CACHE.values()) + arr.size > DENSE_CACHE_CELLS:
        _DENSE_CACHE.clear()
    if arr.size <= DENSE_CACHE_CELLS:
        _DENSE_CACHE[key] = arr


def _dense_chunks(cb: CorpusBlock) -> list[tuple[int, int]]:
    step = max(1, CELL_BUDGET * 4 // cb.width)
    return [(s, min(cb.n, s + step)) for s in range(0, cb.n, step)]


def _dense_t(cb: CorpusBlock, lo: int, hi: int) -> np.ndarray:
    """Feature-major dense block (width x rows lo..hi) of the corpus, cached per worker."""
    key = (cb.token, lo)
    hit = _DENSE_CACHE.get(key)
    if hit is not None:
        return hit
    a, b = cb.offsets[lo], cb.offsets[hi]
    rows = np.repeat(np.arange(hi - lo), np.diff(cb.offsets[lo : hi + 1]))
    dt = np.zeros((cb.width, hi - lo), dtype=np.float64)
    dt[cb.feat[a:b], rows] = cb.weight[a:b]
    _cache_put(key, dt)
    return dt


def _dots_dense(cb: CorpusBlock, n_q, q_rows, q_feat, q_w) -> np.ndarray:
    """Sparse queries times a dense corpus block."""
    dots = np.zeros((n_q, cb.n), dtype=np.float64)
    if len(q_rows) == 0 or cb.n == 0:
        return dots
    # One query at a time: its few rows of the block stay in the processor's cache.
    at = np.searchsorted(q_rows, np.arange(n_q + 1))
    for lo, hi in _dense_chunks(cb):
        dt = _dense_t(cb, lo, hi)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if a < b:
                dots[i, lo:hi] = q_w[a:b] @ dt[q_feat[a:b]]
    return dots


def _feature_sorted(cb: CorpusBlock):
    """Corpus postings sorted by feature: (features, rows, weights), cached per worker."""
    key = (cb.token, -1)
    fs = _DENSE_CACHE.get(key)
    if fs is None:
        rows = np.repeat(np.arange(cb.n), np.diff(cb.offsets))
        order = np.argsort(cb.feat, kind="stable")
        fs = np.stack([cb.feat[order].astype(np.float64), rows[order].astype(np.float64), cb.weight[order]])
        _cache_put(key, fs)
    return fs[0], fs[1].astype(np.int64), fs[2]


def _dots_sparse(cb: CorpusBlock, n_q, q_rows, q_feat, q_w, lo, cnt) -> np.ndarray:
    """Sparse x sparse: every query posting meets the corpus postings of its feature."""
    _, r_sorted, w_sorted = _feature_sorted(cb)
    out = np.zeros(n_q * cb.n, dtype=np.float64)
    csum = np.cumsum(cnt)
    start = 0
    while start < len(cnt):
        base = csum[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(csum, base + 4 * CELL_BUDGET, "right")))
        c = cnt[start:end]
        tot = int(c.sum())
        if tot:
            rep = np.repeat(np.arange(start, end), c)
            first = np.repeat(np.cumsum(c) - c, c)
            pos = lo[rep] + (np.arange(tot) - first)
            out += np.bincount(
                q_rows[rep] * cb.n + r_sorted[pos], weights=q_w[rep] * w_sorted[pos], minlength=n_q * cb.n
            )
        start = end
    return out.reshape(n_q, cb.n)


def dot_products(cb: CorpusBlock, n_q, q_rows, q_feat, q_w) -> np.ndarray:
    """Query x corpus dot products for one sub-batch.

    The sparse product touches only matching postings; when those are a large share of
    a dense pass (long, varied texts), the dense corpus block is cheaper.
    """
    if len(q_rows) == 0 or cb.n == 0:
        return np.zeros((n_q, cb.n), dtype=np.float64)
    f_sorted, _, _ = _feature_sorted(cb)
    lo = np.searchsorted(f_sorted, q_feat, "left")
    cnt = np.searchsorted(f_sorted, q_feat, "right") - lo
    if cb.width <= DENSE_WIDTH_LIMIT and cnt.sum() > DENSE_SHARE * len(q_rows) * cb.n:
        return _dots_dense(cb, n_q, q_rows, q_feat, q_w)
    return _dots_sparse(cb, n_q, q_rows, q_feat, q_w, lo, cnt)


# ---------------------------------------------------------------- selection


def rounded_key(sim: np.ndarray) -> np.ndarray:
    """Similarity rounded half up to nine decimals, as an integer-valued float."""
    return np.floor(sim * ROUND_SCALE + 0.5)


def top_k(sim: np.ndarray, valid: np.ndarray, k: int):
    """Per row, the first k valid columns by (rounded similarity desc, column asc)."""
    r = rounded_key(sim) if valid is None else np.where(valid, rounded_key(sim), -np.inf)
    n = r.shape[1]
    kk = min(k, n)
    if kk == 0 or r.shape[0] == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    if kk == 1:
        # columns are in ascending id order, so the first maximum is the tie-break winner
        cols = np.argmax(r, axis=1)
        rows = np.arange(r.shape[0])
        if valid is not None:
            ok = valid[rows, cols]
            rows, cols = rows[ok], cols[ok]
        return rows, cols, np.ones(len(rows), dtype=np.int64)
    if valid is None:
        valid = np.ones(r.shape, dtype=bool)
    t = -np.partition(-r, kk - 1, axis=1)[:, kk - 1]
    rows, cols = np.nonzero((r >= t[:, None]) & valid)
    order = np.lexsort((cols, -r[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    pos = np.arange(len(rows)) - np.searchsorted(rows, rows, "left")
    keep = pos < kk
    return rows[keep], cols[keep], pos[keep] + 1


@dataclass(frozen=True)
class ScoreSpec:
    mode: str = "topk"
    k: int = 1
    threshold: float | None = None  # rounded similarity must be at least this
    exclude_self: bool = False  # query column ``self_id`` names a corpus id to skip
    only_greater: bool = False  # keep corpus ids greater than ``self_id``
    word_candidates: bool = False  # only rows sharing a word feature are eligible

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")


def _score(cb: CorpusBlock, n_q, q_rows, q_feat, q_w, self_ids, spec: ScoreSpec):
    """Scores of one query sub-batch against one corpus block; returns selected cells."""
    dots = dot_products(cb, n_q, q_rows, q_feat, q_w)
    q_norm = np.sqrt(np.bincount(q_rows, weights=q_w * q_w, minlength=n_q))
    denom = q_norm[:, None] * cb.norms[None, :]
    with np.errstate(invalid="ignore", divide="ignore"):
        sim = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    valid = None
    if spec.exclude_self and self_ids is not None:
        valid = cb.ids[None, :] != self_ids[:, None]
    if spec.only_greater and self_ids is not None:
        valid = cb.ids[None, :] > self_ids[:, None]
    if spec.word_candidates:
        wm = q_feat < cb.word_width
        wdots = dot_products(cb, n_q, q_rows[wm], q_feat[wm], q_w[wm]) > 0
        valid = wdots if valid is None else valid & wdots
    if spec.mode == "topk":
        return top_k(sim, valid, spec.k) + (sim,)
    keep = sim > 0 if spec.mode == "positive" else rounded_key(sim) >= round(spec.threshold * ROUND_SCALE)
    rows, cols = np.nonzero(keep if valid is None else keep & valid)
    return rows, cols, np.zeros(len(rows), dtype=np.int64), sim


_BOUNDED: dict[str, BoundedCorpus | None] = {}


def bounded_corpus(cb: CorpusBlock) -> BoundedCorpus | None:
    """The corpus with its block bounds, kept for a worker's next batches; null if they take too much memory."""
    if cb.token not in _BOUNDED:
        _BOUNDED.clear()
        _BOUNDED[cb.token] = BoundedCorpus(cb.ids, cb.offsets, cb.feat, cb.weight, cb.norms, cb.width, cb.word_width) if BoundedCorpus.fits(cb.feat, cb.n) else None
    return _BOUNDED[cb.token]


def _search(corpus: BoundedCorpus, n, rows, feat, weight, self_ids, spec: ScoreSpec):
    """Selected pairs of all queries with their ranks and similarities, and how many pairs were scored."""
    least = -np.inf if spec.threshold is None else round(spec.threshold * ROUND_SCALE)
    k = spec.k if spec.mode == "topk" else None
    query, row, similarity, scored = corpus.search(n, rows, feat, weight, k, least, self_ids, spec.only_greater, spec.word_candidates)
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1 if k else np.zeros(len(query), np.int64)
    return query, row, rank, similarity, scored


def _score_all(cb: CorpusBlock, n, rows, feat, weight, self_all, spec: ScoreSpec):
    """Selected pairs with their ranks and similarities, after scoring every pair."""
    per_row = np.bincount(rows, minlength=n)
    cells_per_row = max(1, cb.n)
    out_q, out_c, out_s, out_r = [], [], [], []
    start = 0
    row_start = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(per_row, out=row_start[1:])
    while start < n:
        end = min(n, start + max(1, CELL_BUDGET // cells_per_row))
        a, b = row_start[start], row_start[end]
        sub_self = self_all[start:end] if self_all is not None else None
        qi, ci, rank, sim = _score(cb, end - start, rows[a:b] - start, feat[a:b], weight[a:b], sub_self, spec)
        out_q.append(qi + start)
        out_c.append(ci)
        out_s.append(sim[qi, ci])
        out_r.append(rank)
        start = end
    qi = np.concatenate(out_q) if out_q else np.zeros(0, dtype=np.int64)
    ci = np.concatenate(out_c) if out_c else np.zeros(0, dtype=np.int64)
    parts = [np.concatenate(p) if p else np.zeros(0, kind) for p, kind in ((out_r, np.int64), (out_s, float))]
    return qi, ci, *parts


def score_batches(cb: CorpusBlock, batch, key_cols, idf_word, idf_char, spec: ScoreSpec) -> Iterator[pa.RecordBatch]:
    """``score_table`` in parts of a bounded number of pairs, however many rows match."""
    step = len(batch) if spec.mode == "topk" else max(1, PAIR_BUDGET // max(1, cb.n))
    for start in range(0, len(batch), max(1, step)):
        yield score_table(cb, batch.slice(start, step), key_cols, idf_word, idf_char, spec)


def score_table(cb: CorpusBlock, batch, key_cols, idf_word, idf_char, spec: ScoreSpec) -> pa.RecordBatch:
    """Score every row of an Arrow batch of queries; one output row per selected pair."""
    n, rows, feat, weight = weigh_counts(batch.column("wc"), batch.column("cc"), idf_word, idf_char)
    self_all = None
    if spec.exclude_self or spec.only_greater:
        self_all = np.asarray(batch.column("self_id").to_numpy(zero_copy_only=False), dtype=np.int64)
    corpus = bounded_corpus(cb) if cb.n and spec.mode != "positive" else None
    if corpus:
        qi, ci, rank, sim, _ = _search(corpus, n, rows, feat, weight, self_all, spec)
    else:
        qi, ci, rank, sim = _score_all(cb, n, rows, feat, weight, self_all, spec)
    keys = batch.select(key_cols).take(pa.array(qi, type=pa.int64()))
    cols = [keys.column(i) for i in range(len(key_cols))]
    cols += [
        pa.array(cb.ids[ci], type=pa.int64()),
        pa.array(sim, type=pa.float64()),
        pa.array(rank, type=pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(cols, names=[*key_cols, "cid", "similarity", "rank"])


# ---------------------------------------------------------------- Spark plans


def _out_schema(queries: DataFrame, key_cols: list[str], id_col: str) -> T.StructType:
    fields = [queries.schema[c] for c in key_cols]
    return T.StructType(
        [
            *fields,
            T.StructField(id_col, T.LongType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )


def score(
    index: FaqIndex,
    queries: DataFrame,
    key_cols: list[str],
    spec: ScoreSpec = ScoreSpec(),
    *,
    corpus_rows: DataFrame | None = None,
    max_broadcast_postings: int = MAX_BROADCAST_POSTINGS,
    corpus_block_rows: int = CORPUS_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Score ``queries`` (``key_cols``, ``wc``, ``cc`` [, ``self_id``]) against the corpus.

    ``corpus_rows`` restricts the eligible corpus rows (a subset of ``index.rows``); IDF
    and N always come from the full index. Returns ``*key_cols, <id>, similarity, rank``;
    ``rank`` is 1..k in top-k mode and 0 otherwise.
    """
    id_col = index.id_col
    corpus = (corpus_rows if corpus_rows is not None else index.rows).select(id_col, "wc", "cc")
    idf_w, idf_c = index.word_idf_values, index.char_idf_values
    need = list(key_cols) + ["wc", "cc"] + (["self_id"] if spec.exclude_self or spec.only_greater else [])
    queries = queries.select(*need)
    schema = _out_schema(queries, key_cols, id_col)
    out_names = [*key_cols, id_col, "similarity", "rank"]

    if corpus_rows is None:
        n_rows, nnz = index.n_docs, index.total_nnz
    else:
        st = corpus.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.size("wc.indices") + F.size("cc.indices")), F.lit(0)).alias("nnz"),
        ).first()
        n_rows, nnz = int(st["n"]), int(st["nnz"])

    if nnz <= max_broadcast_postings and n_rows <= max_broadcast_postings:
        bc = _corpus_broadcast(index, corpus, corpus_rows is None)

        def run(batches):
            block, iw, ic = bc.value
            for batch in batches:
                for scored in score_batches(block, batch, list(key_cols), iw, ic, spec):
                    yield scored.rename_columns(out_names)

        return queries.mapInArrow(run, schema)

    return _score_blocked(
        queries, corpus, key_cols, spec, id_col, idf_w, idf_c, n_rows, nnz, corpus_block_rows, query_block_rows, schema
    )


def scored_pairs(index: FaqIndex, queries: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """``k, n_texts, n_pairs, n_scored``: how many pairs finding the best ``k`` rows looks at.

    For corpora that are sent to every task, from one row per query in ``queries`` (``wc``, ``cc``).
    """
    bc, n_rows = _corpus_broadcast(index, index.rows.select(index.id_col, "wc", "cc"), True), index.n_docs

    def run(batches):
        block, iw, ic = bc.value
        for batch in batches:
            weighed = weigh_counts(batch.column("wc"), batch.column("cc"), iw, ic)
            corpus = bounded_corpus(block)
            scored = [_search(corpus, *weighed, None, ScoreSpec(k=k))[-1] if corpus else len(batch) * block.n for k in ks]
            yield pa.record_batch({"k": pa.array(ks, pa.int32()), "n": pa.array([len(batch)] * len(ks), pa.int64()), "scored": pa.array(scored, pa.int64())})

    totals = queries.select("wc", "cc").mapInArrow(run, "k int, n long, scored long").groupBy("k")
    return totals.agg(F.sum("n").alias("n_texts"), (F.sum("n") * n_rows).alias("n_pairs"), F.sum("scored").alias("n_scored"))


def _corpus_broadcast(index: FaqIndex, corpus: DataFrame, cacheable: bool):
    """Broadcast the weighted corpus once per index (reused by every micro-batch)."""
    cached = getattr(index, "_broadcast", None)
    if cacheable and cached is not None:
        return cached
    tbl = corpus.toArrow()
    idf_w, idf_c = index.word_idf_values, index.char_idf_values
    cb = corpus_block(tbl.column(index.id_col).to_numpy(), tbl.column("wc"), tbl.column("cc"), idf_w, idf_c)
    bc = corpus.sparkSession.sparkContext.broadcast((cb, idf_w, idf_c))
    if cacheable:
        index._broadcast = bc
    return bc


def _score_blocked(queries, corpus, key_cols, spec, id_col, idf_w, idf_c, n_rows, nnz, corpus_block_rows, query_block_rows, schema):
    n_cb = max(1, math.ceil(n_rows / corpus_block_rows), math.ceil(nnz / BLOCK_POSTINGS))
    n_q = queries.count()
    # at least two groups per core, as far as there are queries
    spread = math.ceil(2 * queries.sparkSession.sparkContext.defaultParallelism / n_cb)
    n_qb = max(1, math.ceil(n_q / query_block_rows), min(spread, n_q))
    key_hash = F.xxhash64(*[F.col(c) for c in key_cols])
    # block keys must have one type on both sides, or the two sides hash differently
    q = queries.withColumn("qb", F.pmod(key_hash, F.lit(n_qb)).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1)))
    )
    # own column names: queries may be rows of the same corpus
    named = corpus.select(F.col(id_col).alias("corpus_id"), F.col("wc").alias("corpus_wc"), F.col("cc").alias("corpus_cc"))
    c = named.withColumn("cb", F.pmod(F.xxhash64("corpus_id"), F.lit(n_cb)).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1)))
    )
    keys = list(key_cols)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return schema_empty()
        block = corpus_block(right.column("corpus_id").to_numpy(), right.column("corpus_wc"), right.column("corpus_cc"), idf_w, idf_c)
        # a group beyond what one Arrow string column holds comes in several batches
        out = [score_table(block, batch, keys, idf_w, idf_c, spec) for batch in left.to_batches() if batch.num_rows]
        return pa.Table.from_batches(out).rename_columns([*keys, id_col, "similarity", "rank"])

    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    )

    def schema_empty():
        return arrow_schema.empty_table()

    scored = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInArrow(run, schema)
    if spec.mode != "topk" or n_cb == 1:
        return scored
    w = Window.partitionBy(*key_cols).orderBy(F.round("similarity", 9).desc(), F.col(id_col).asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= spec.k)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported key type {dt}")
