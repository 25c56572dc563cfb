"""Normalisation and rule hits against a plain-Python statement of the fold, on whole tables."""

import pytest
from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import ENDING, PARTICLE
from faqlens.plans import audit, retrieval


def fold_stage(s, rules, hits):
    words = s.rstrip(" ").split(" ")
    for rule in rules:
        if " " in rule.suffix:
            continue
        for i, w in enumerate(words):
            if w.endswith(rule.suffix):
                hits[rule.rule_id] = hits.get(rule.rule_id, 0) + 1
                words[i] = w[: len(w) - len(rule.suffix)] + rule.replacement
    return " ".join(words)


def normalise(s, rules, hits):
    if s is None:
        return None
    return fold_stage(fold_stage(s, rules.stage(PARTICLE), hits), rules.stage(ENDING), hits)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_fold_and_hits_match_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rules = retrieval.rules_of(spark, data_dir)
    qa = spark.read.parquet(f"{data_dir}/qa_pairs.parquet")
    got = qa.select("qa_id", "question", text.normalise(F.col("question"), rules).alias("n")).collect()
    hits = {}
    for r in got:
        assert r.n == normalise(r.question, rules, hits), r.question
    counted = {r.rule_id: r.hits for r in audit.rule_hit_counts(spark, data_dir).collect()}
    for rule_id, n in counted.items():
        assert n == hits.get(rule_id, 0)


def test_queries_fold_case_first(spark, odd):
    rules = retrieval.rules_of(spark, odd)
    rows = retrieval.prepare_queries(spark, odd).collect()
    for r in rows:
        if r.text is None:
            assert r.query_lower is None and r.query_norm is None
        else:
            assert r.query_norm == normalise(r.query_lower, rules, {})
