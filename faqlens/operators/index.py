"""The retrieval index: normalised corpus, hashed counts, fitted IDF and settings.

``build_index`` runs normalisation, tokenisation and hashing as one projection over the
corpus, materialises that once, and fits both IDF tables with map-side aggregates. The
index keeps everything a query needs (both IDF tables, N, bucket count, rules and case
folding), so queries are mapped into the same space without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import RuleSet
from faqlens.operators import features
from faqlens.sources.storage import materialize

DEFAULT_BUCKETS = 1000


@dataclass
class FaqIndex:
    rows: DataFrame  # id, question_norm, response, extras, words, chars, wc, cc
    word_idf: DataFrame  # bucket, doc_freq, idf
    char_idf: DataFrame
    n_docs: int
    n_buckets: int
    rules: RuleSet
    fold_corpus_case: bool
    id_col: str
    total_nnz: int
    word_idf_values: np.ndarray = field(repr=False)
    char_idf_values: np.ndarray = field(repr=False)

    @property
    def feature_width(self) -> int:
        return 2 * self.n_buckets

    def texts(self) -> DataFrame:
        return self.rows.select(self.id_col, "question_norm", "response")

    def word_tf(self) -> DataFrame:
        return features.counts_to_rows(self.rows, [self.id_col], "wc")

    def char_tf(self) -> DataFrame:
        return features.counts_to_rows(self.rows, [self.id_col], "cc")

    def postings(self) -> DataFrame:
        """``id, feature, weight``: words at 0..n-1, characters at n..2n-1, no zeros."""
        return features.weight_rows(self.word_tf(), self.word_idf, [self.id_col]).unionByName(
            features.weight_rows(self.char_tf(), self.char_idf, [self.id_col], self.n_buckets)
        )

    def vectors(self) -> DataFrame:
        """One row per indexed row: sorted ``features`` array<struct<index, value>>."""
        entry = F.struct(F.col("feature").alias("index"), F.col("weight").alias("value"))
        grouped = self.postings().groupBy(self.id_col).agg(F.array_sort(F.collect_list(entry)).alias("features"))
        empty = F.array().cast("array<struct<index:int,value:double>>")
        return self.rows.select(self.id_col).join(grouped, self.id_col, "left").select(
            self.id_col, F.coalesce("features", empty).alias("features")
        )


def normalised_corpus(
    corpus: DataFrame,
    rules: RuleSet,
    *,
    id_col: str = "qa_id",
    question_col: str = "question",
    fold_corpus_case: bool = False,
) -> DataFrame:
    """Add ``question_norm``; with ``fold_corpus_case`` the question is lower-cased first."""
    q = F.col(question_col)
    if fold_corpus_case:
        q = text.fold_case(q)
    return corpus.withColumn("question_norm", text.normalise(q, rules))


def featurise_text(df: DataFrame, norm_col: str, n_buckets: int) -> DataFrame:
    """Add ``words``, ``chars`` and their hashed counts ``wc`` and ``cc``."""
    df = df.withColumn("words", text.word_tokens(F.col(norm_col))).withColumn(
        "chars", text.char_tokens(F.col(norm_col))
    )
    df = features.hashed_counts(df, "words", n_buckets, "wc")
    return features.hashed_counts(df, "chars", n_buckets, "cc")


def build_index(
    corpus: DataFrame,
    rules: RuleSet,
    *,
    n_buckets: int = DEFAULT_BUCKETS,
    fold_corpus_case: bool = False,
    id_col: str = "qa_id",
    question_col: str = "question",
    response_col: str = "response",
    extra_cols: tuple[str, ...] = (),
) -> FaqIndex:
    """Normalise, tokenise, hash and weight the corpus once.

    Rows with a null question are left out of the index and of N. Repeated questions
    stay separate rows keyed by ``id_col``. An empty indexed corpus raises ``ValueError``.
    """
    rows = corpus.filter(F.col(question_col).isNotNull()).select(
        F.col(id_col),
        F.col(question_col).alias("question"),
        F.col(response_col).alias("response") if response_col else F.lit(None).cast("string").alias("response"),
        *extra_cols,
    )
    rows = normalised_corpus(rows, rules, id_col=id_col, question_col="question", fold_corpus_case=fold_corpus_case)
    rows = materialize(featurise_text(rows, "question_norm", n_buckets))

    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.size("wc.indices") + F.size("cc.indices")), F.lit(0)).alias("nnz"),
    ).first()
    n_docs, total_nnz = int(stats["n"]), int(stats["nnz"])
    if n_docs == 0:
        raise ValueError("the corpus has no row with a question; nothing to index")

    word_idf = materialize(features.fit_idf(features.counts_to_rows(rows, [id_col], "wc"), n_docs, n_buckets))
    char_idf = materialize(features.fit_idf(features.counts_to_rows(rows, [id_col], "cc"), n_docs, n_buckets))
    return FaqIndex(
        rows=rows,
        word_idf=word_idf,
        char_idf=char_idf,
        n_docs=n_docs,
        n_buckets=n_buckets,
        rules=rules,
        fold_corpus_case=fold_corpus_case,
        id_col=id_col,
        total_nnz=total_nnz,
        word_idf_values=idf_array(word_idf, n_buckets),
        char_idf_values=idf_array(char_idf, n_buckets),
    )


def idf_array(idf: DataFrame, n_buckets: int) -> np.ndarray:
    """The idf table as a dense array indexed by bucket (``n_buckets`` is bounded)."""
    tbl = idf.select("bucket", "idf").toArrow()
    out = np.zeros(n_buckets, dtype=np.float64)
    out[tbl.column("bucket").to_numpy()] = tbl.column("idf").to_numpy()
    return out


def prepare_queries(df: DataFrame, text_col: str, rules: RuleSet) -> DataFrame:
    """Add ``query_lower`` (Unicode lower case) and ``query_norm`` (normalised)."""
    lowered = text.fold_case(F.col(text_col))
    return df.withColumn("query_lower", lowered).withColumn("query_norm", text.normalise(F.col("query_lower"), rules))


def query_features(index: FaqIndex, df: DataFrame, norm_col: str = "query_norm") -> DataFrame:
    """Add hashed counts ``wc`` and ``cc`` of the normalised query text."""
    return featurise_text(df, norm_col, index.n_buckets)


def query_postings(index: FaqIndex, counted: DataFrame, id_cols: list[str]) -> DataFrame:
    """``*ids, feature, weight`` of queries, weighted by the index's IDF (never refitted)."""
    w = features.weight_rows(features.counts_to_rows(counted, id_cols, "wc"), index.word_idf, id_cols)
    c = features.weight_rows(features.counts_to_rows(counted, id_cols, "cc"), index.char_idf, id_cols, index.n_buckets)
    return w.unionByName(c)
