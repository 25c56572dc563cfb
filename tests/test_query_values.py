"""Feature tables and answer reports, recomputed with MLlib vectors, NumPy and pandas.

The tables with odd rows are used throughout: nulls, repeated rows and repeated keys.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.plans import audit, bot, retrieval, similarity

EXIT = "종료"


class Model:
    """MLlib's features of a corpus, and its best match for any normalised query."""

    def __init__(self, spark, rules, corpus, buckets=1000, key="qa_id"):
        self.rules, self.key = rules, key
        rows = corpus.filter("question is not null").withColumn("qn", text.normalise(F.col("question"), rules))
        self.hashing = [HashingTF(inputCol=c, outputCol=f"t{c}", numFeatures=buckets) for c in "wc"]
        counted = self._counted(rows)
        self.idf = [IDF(inputCol=f"t{c}", outputCol=f"i{c}").fit(counted) for c in "wc"]
        found = self.vectors(counted, [key, "qn"])
        found = found.sort_values(key)
        self.ids, self.norms, self.matrix = found[key].to_numpy(), found.qn.to_numpy(), np.stack(found.v)

    def _counted(self, df):
        df = df.withColumn("w", text.word_tokens(F.col("qn"))).withColumn("c", text.char_tokens(F.col("qn")))
        for one in self.hashing:
            df = one.transform(df)
        return df

    def vectors(self, counted, columns):
        for one in self.idf:
            counted = one.transform(counted)
        rows = VectorAssembler(inputCols=["iw", "ic"], outputCol="v").transform(counted).select(*columns, "v").collect()
        return pd.DataFrame([(*r[:-1], r.v.toArray()) for r in rows], columns=[*columns, "v"])

    def queries(self, df, key):
        """``key, qn, v`` of the non-null texts."""
        return self.vectors(self._counted(df.filter("text is not null").withColumn("qn", text.normalise(F.lower("text"), self.rules))), [key, "qn"])

    def best(self, queries):
        """Position and similarity of each query's best corpus row."""
        q = np.stack(queries.v)
        size = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(self.matrix, axis=1)[None]
        sim = np.where(size > 0, q @ self.matrix.T / np.where(size > 0, size, 1), 0)
        at = np.array([np.lexsort((np.arange(len(s)), -np.round(s, 9)))[0] for s in sim])
        return at, sim[np.arange(len(q)), at]


@pytest.fixture(scope="module")
def model(spark, odd):
    return Model(spark, retrieval.rules_of(spark, odd), spark.read.parquet(f"{odd}/qa_pairs.parquet").distinct())


@pytest.fixture(scope="module")
def messages(spark, odd, model):
    """Every distinct message with its query, its best match, and whether the bot answers it."""
    log = spark.read.parquet(f"{odd}/chat_messages.parquet").drop("client").dropDuplicates(["msg_id"])
    rows = log.toPandas()
    found = model.queries(log, "msg_id")
    at, sim = model.best(found)
    rows = rows.merge(found.assign(qa_id=model.ids[at], matched=model.norms[at], similarity=sim), on="msg_id", how="left")
    exits = rows[rows.text.fillna("").str.lower() == EXIT].groupby("session_id").seq.min()
    rows["due"] = ~(rows.seq >= rows.session_id.map(exits))
    rows["day"] = rows.sent_at.dt.date
    return rows


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-8)
    return (a is None and (b is None or b != b)) or a == b


def same(got, want):
    """Equal sets of rows, floats within rounding; the first column or two are the key."""
    got, want = ([tuple(r) for r in rows] for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=lambda r: repr(r[:2])), sorted(want, key=lambda r: repr(r[:2]))):
        assert all(map(close, a, b)), (a, b)


def test_query_feature_tables(spark, odd, model):
    log = spark.read.parquet(f"{odd}/chat_messages.parquet").dropDuplicates(["msg_id"])
    want = {int(r.msg_id): r.v for r in model.queries(log, "msg_id").itertuples()}
    got = Counter()
    for r in retrieval.featurize_queries(spark, odd).toLocalIterator():
        assert math.isclose(r.weight, want[r.msg_id][r.feature], abs_tol=1e-9)
        got[r.msg_id] += 1
    assert got == Counter({i: int((v != 0).sum()) for i, v in want.items() if v.any()})
    norms = [("query", i, int((v != 0).sum()), float(np.linalg.norm(v))) for i, v in want.items()]
    norms += [("corpus", int(i), int((v != 0).sum()), float(np.linalg.norm(v))) for i, v in zip(model.ids, model.matrix)]
    same(retrieval.vector_norms(spark, odd).collect(), norms)
    zero = {i for i, v in want.items() if not v.any()}
    assert {r.msg_id for r in audit.unscorable_messages(spark, odd).collect()} == zero


def test_explanations(spark, odd, messages):
    asked = messages[messages.text.notna()].set_index("msg_id")
    rows = retrieval.explain_match(spark, odd).filter("qa_id is not null").collect()
    assert {r.msg_id for r in rows} == set(asked.index)
    for r in rows:
        one = asked.loc[r.msg_id]
        assert r.qa_id == one.qa_id and one.matched in r.reason
        assert math.isclose(float(r.reason.split()[-1].rstrip(")")), one.similarity, abs_tol=1e-9)


def test_reports_on_the_bots_answers(spark, odd, messages):
    none = lambda v: None if v != v else v
    answered = messages[messages.due & messages.text.notna()]
    found = answered[answered.similarity > 0]
    stored = spark.read.parquet(f"{odd}/qa_pairs.parquet").toPandas().drop_duplicates("qa_id").set_index("qa_id")

    per_entry = found.groupby("qa_id").agg(n=("msg_id", "size"), users=("user_id", "nunique"), mean=("similarity", "mean")).reset_index()
    top = per_entry.sort_values(["n", "qa_id"], ascending=[False, True]).head(20)
    same(bot.popular_matches(spark, odd).collect(), [(k, int(r.qa_id), stored.question[r.qa_id], r.n, r.users, r.mean) for k, r in enumerate(top.itertuples(), 1)])

    bins = np.minimum(np.floor(answered.similarity.round(9) * 10), 9).astype(int)
    count = Counter(zip(answered.channel.fillna(""), bins))
    assert {(r.channel or "", r.bin): r.n for r in bot.score_distribution(spark, odd).collect()} == dict(count)

    for r in bot.best_score_quantiles(spark, odd).collect():
        values = np.sort(answered[answered.channel.fillna("") == (r.channel or "")].similarity)
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = (np.searchsorted(values, value + e, side) for e, side in ((-1e-9, "left"), (1e-9, "right")))
            assert low - 0.01 * r.n <= math.ceil(q * r.n) <= high + 0.01 * r.n and low < high

    label = found.qa_id.map(stored.category).str.strip(" ").replace("", None)
    groups = found.assign(label=label.where(label.notna(), None)).groupby(["day", "label"], dropna=False).similarity.agg(["size", "mean"])
    same(bot.matches_by_category(spark, odd).collect(), [(day, none(name), r["size"], r["mean"]) for (day, name), r in groups.iterrows()])

    want = []
    for (day, channel), rows in messages.groupby(["day", "channel"], dropna=False):
        own = rows[rows.due & rows.text.notna()].similarity
        want.append((day, none(channel), len(rows), len(own), int((own == 0).sum()), float(own.mean()) if len(own) else None))
    same(bot.answers_by_channel_daily(spark, odd).collect(), want)


def test_repeated_questions(spark, odd, messages):
    groups = messages[messages.text.notna()].groupby(["user_id", "qn"])
    want = [(u, q, len(g), g.session_id.nunique(), g.sent_at.min(), g.sent_at.max()) for (u, q), g in groups if len(g) > 1]
    same(audit.repeat_questions_per_user(spark, odd).collect(), want)


def test_labels_and_settings_that_change_answers(spark, odd, messages):
    qa = spark.read.parquet(f"{odd}/qa_pairs.parquet").distinct()
    rules = retrieval.rules_of(spark, odd)
    asked = messages[messages.text.notna()].set_index("msg_id")
    log = spark.read.parquet(f"{odd}/chat_messages.parquet").dropDuplicates(["msg_id"])

    folded = Model(spark, rules, qa.withColumn("question", F.lower("question")))
    queries = folded.queries(log, "msg_id")
    at, _ = folded.best(queries)
    other = dict(zip(queries.msg_id, folded.ids[at]))
    want = {(i, asked.qa_id[i], b) for i, b in other.items() if asked.qa_id[i] != b}
    assert {(r.msg_id, r.qa_id_kept, r.qa_id_folded) for r in similarity.case_folding_effect(spark, odd).collect()} == want

    by_id = Model(spark, retrieval.rules_of(spark, odd, "rule_id"), qa)
    queries = by_id.queries(log, "msg_id")
    at, _ = by_id.best(queries)
    want = {(i, asked.qa_id[i], b) for i, b in zip(queries.msg_id, by_id.ids[at]) if asked.qa_id[i] != b}
    assert {(r.msg_id, r.qa_id_priority, r.qa_id_rule_id) for r in similarity.rule_order_answer_effect(spark, odd).collect()} == want
