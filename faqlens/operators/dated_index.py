"""One index for all days of a corpus that editors change.

Between two edits the corpus stays the same, so days fall into periods, numbered from 0. Every
wording of an entry is normalised and hashed once, with the periods in which it stands. An edit
changes document frequencies by one up and one down, so the weights of all periods are running
sums of these changes. Likewise each distinct text is prepared once, however many days it is
asked on, and all days are scored in one job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faqlens.functions.rules import RuleSet
from faqlens.operators import features, scoring
from faqlens.operators.answer import cpu_partitions
from faqlens.operators.index import DEFAULT_BUCKETS, FaqIndex, featurise_text, idf_array, normalised_corpus, prepare_queries
from faqlens.sources.storage import materialize, write_table

MATCH = ["text", "query_norm", "period", "qa_id", "similarity"]


@dataclass
class DatedIndex:
    rows: DataFrame  # qa_id, question_norm, response, first and stop period, words, chars, wc, cc
    changes: list[dt.date]  # the first day of each period after period 0
    weights: DataFrame  # period, feature, doc_freq, idf; words at 0..n-1, characters at n..2n-1
    n_docs: list[int]  # by period
    n_buckets: int
    rules: RuleSet
    total_nnz: int

    def period(self, day: Column) -> Column:
        """The period that ``day`` lies in."""
        return _period(self.changes, day)

    def at(self, period: int) -> FaqIndex:
        """The index of one period, as ``build_index`` makes it from that period's corpus."""
        weights = self.weights.filter(F.col("period") == period)
        word = weights.filter(F.col("feature") < self.n_buckets).select(F.col("feature").alias("bucket"), "doc_freq", "idf")
        char = weights.filter(F.col("feature") >= self.n_buckets).select((F.col("feature") - self.n_buckets).alias("bucket"), "doc_freq", "idf")
        rows = self.rows.filter((F.col("first") <= period) & (F.col("stop") > period)).drop("first", "stop")
        values = idf_array(word, self.n_buckets), idf_array(char, self.n_buckets)
        return FaqIndex(rows, word, char, self.n_docs[period], self.n_buckets, self.rules, False, "qa_id", self.total_nnz, *values)


def _period(changes: list[dt.date], day: Column) -> Column:
    starts = F.array(*[F.lit(c) for c in changes]).cast("array<date>")
    return F.size(F.filter(starts, lambda start: start <= day))


def _running(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, period, change``: by how much the count of ``rows`` grows as a period begins."""
    steps = F.array(F.struct(F.col("first").alias("period"), F.lit(1).alias("by")), F.struct(F.col("stop").alias("period"), F.lit(-1).alias("by")))
    return rows.select(*keys, F.inline(steps)).groupBy(*keys, "period").agg(F.sum("by").alias("change"))


def build_dated_index(versions: DataFrame, rules: RuleSet, n_buckets: int = DEFAULT_BUCKETS) -> DatedIndex:
    """Index ``versions``: ``qa_id, question, response`` from day ``since`` until before day ``until``.

    A null ``since`` or ``until`` is open. Rows without a question are left out.
    """
    versions = versions.filter("question is not null")
    days = versions.select(F.explode(F.array("since", "until")).alias("day")).filter("day is not null").distinct()
    changes = sorted(r.day for r in days.collect())  # at most one for each calendar day
    periods = len(changes) + 1
    first = F.when(F.col("since").isNull(), 0).otherwise(_period(changes, F.col("since")))
    stop = F.when(F.col("until").isNull(), periods).otherwise(_period(changes, F.col("until")))
    rows = normalised_corpus(versions.select("qa_id", "question", "response", first.alias("first"), stop.alias("stop")), rules)
    rows = materialize(featurise_text(rows, "question_norm", n_buckets))

    grown = {r.period: r.change for r in _running(rows, []).collect()}
    n_docs = np.cumsum([grown.get(p, 0) for p in range(periods)]).tolist()
    nnz = rows.agg(F.coalesce(F.sum(F.size("wc.indices") + F.size("cc.indices")), F.lit(0))).first()[0]

    counts = [features.counts_to_rows(rows, ["first", "stop"], c).select("first", "stop", (F.col("bucket") + at).alias("feature")) for c, at in (("wc", 0), ("cc", n_buckets))]
    grid = rows.sparkSession.range(periods * 2 * n_buckets).select((F.col("id") % periods).cast("int").alias("period"), F.floor(F.col("id") / periods).cast("int").alias("feature"))
    so_far = Window.partitionBy("feature").orderBy("period")
    doc_freq = F.sum(F.coalesce("change", F.lit(0))).over(so_far)
    n = F.array(*[F.lit(float(x)) for x in n_docs])[F.col("period")]
    weights = grid.join(_running(counts[0].union(counts[1]), ["feature"]), ["feature", "period"], "left").select("period", "feature", doc_freq.alias("doc_freq"))
    weights = materialize(weights.withColumn("idf", F.log((n + 1.0) / (F.col("doc_freq").cast("double") + 1.0))))
    return DatedIndex(rows, changes, weights, n_docs, n_buckets, rules, int(nnz))


def dated_matches(index: DatedIndex, texts: DataFrame, max_broadcast_postings: int = scoring.MAX_BROADCAST_POSTINGS) -> DataFrame:
    """The best entry of each distinct ``text`` and ``period``: ``text, query_norm, period, qa_id, similarity``.

    Null texts are left out. In a period without entries, ``qa_id`` and ``similarity`` are null.
    """
    asked = texts.filter("text is not null").groupBy("text").agg(F.collect_set("period").alias("periods"))
    parts = cpu_partitions(asked)
    prepared = featurise_text(prepare_queries(asked.repartition(parts), "text", index.rules), "query_norm", index.n_buckets)
    prepared = write_table(prepared.select("text", "query_norm", "periods", "wc", "cc"), "dated_texts")
    queries = prepared.select("text", "query_norm", F.explode("periods").alias("period"), "wc", "cc")
    if index.total_nnz + len(index.n_docs) * 2 * index.n_buckets <= max_broadcast_postings:
        return _score_where_they_lie(index, queries.repartitionByRange(parts, "period", "text").sortWithinPartitions("period"))
    found = []
    for period, n in enumerate(index.n_docs):
        own = queries.filter(F.col("period") == period)
        if n:
            found.append(scoring.score(index.at(period), own, MATCH[:3], max_broadcast_postings=max_broadcast_postings).select(*MATCH))
        else:
            found.append(own.select(*MATCH[:3], F.lit(None).cast("long").alias("qa_id"), F.lit(None).cast("double").alias("similarity")))
    return reduce(DataFrame.union, found)


def _score_where_they_lie(index: DatedIndex, queries: DataFrame) -> DataFrame:
    """Score queries, which lie by period, against wordings and weights that every task gets."""
    wordings = index.rows.select("qa_id", "first", "stop", "wc", "cc").toArrow()
    weights = index.weights.toArrow()
    idf = np.zeros((len(index.n_docs), 2 * index.n_buckets))
    idf[weights["period"].to_numpy(), weights["feature"].to_numpy()] = weights["idf"].to_numpy()
    sent, n_buckets = queries.sparkSession.sparkContext.broadcast((wordings, idf)), index.n_buckets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings, idf = sent.value
        first, stop = wordings["first"].to_numpy(), wordings["stop"].to_numpy()
        current = block = None
        for batch in batches:
            periods = batch["period"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(periods)) + 1), len(periods)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                own, period = batch.slice(a, b - a), periods[a]
                weights = idf[period, :n_buckets], idf[period, n_buckets:]
                if period != current:
                    rows = wordings.filter(pa.array((first <= period) & (stop > period)))
                    block = scoring.corpus_block(rows["qa_id"].to_numpy(), rows["wc"], rows["cc"], *weights) if len(rows) else None
                    current = period
                if block:
                    yield scoring.score_table(block, own, MATCH[:3], *weights, scoring.ScoreSpec()).select([0, 1, 2, 3, 4]).rename_columns(MATCH)
                else:
                    yield pa.record_batch([*own.select(MATCH[:3]).columns, pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.float64())], MATCH)

    return queries.mapInArrow(run, "text string, query_norm string, period int, qa_id long, similarity double")
