"""Normalisation and tokenisation: the suffix fold, word and character tokens, buckets."""

from pyspark.sql import functions as F

from faqlens.functions import text
from faqlens.functions.rules import ENDING, PARTICLE, RuleSet, SuffixRule, load_rules
from faqlens.operators import features

F2 = [
    ("날씨가 추워요", "날씨 추워요", "날씨 추우다"),
    ("학교에서 공부해요", "학교 공부해요", "학교 공부하다"),
    ("집으로 와요", "집 와요", "집 오다"),
    ("집에는 없습니다", "집 없습니다", "집 없다"),
    ("학교에서는", "학교에서", "학교에서"),
    ("도착하였습니다", "도착하였습니다", "도착하다"),
    ("나는 이 책을 읽어요", "나  책 읽어요", "나  책 읽다"),
    ("책 이", "책 ", "책"),
    ("사과", "사", "사"),
    ("추워요?", "추워요?", "추워요?"),
    ("", "", ""),
    (None, None, None),
]


def few_rules():
    """A few suffixes, enough for the sentences above, each stage in the order it runs."""
    particles = [SuffixRule(i, PARTICLE, s, "", i) for i, s in enumerate("에서 으로 는 이 가 을 에 과".split())]
    endings = [("습니다", "다"), ("하였다", "하다"), ("워요", "우다"), ("와요", "오다"), ("해요", "하다"), ("어요", "다")]
    return RuleSet(tuple(particles), tuple(SuffixRule(100 + i, ENDING, s, r, i) for i, (s, r) in enumerate(endings)))


def test_rules_fold_in_order(spark):
    rules = few_rules()
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(F2)], "id long, t string")
    got = df.select(
        "id", text.strip_particles(F.col("t"), rules).alias("p"), text.normalise(F.col("t"), rules).alias("n")
    ).orderBy("id").collect()
    for row, (_, particles, full) in zip(got, F2):
        assert row.p == particles
        assert row.n == full


def test_rule_table_order_and_nulls(spark):
    rows = [
        (1, "particle", "이", None, 20, True),
        (2, "particle", "에서", "", 10, True),
        (3, "ending", "요", "다", 30, True),
        (4, "ending", "해요", "하다", 10, True),
        (5, "ending", "요", "다", 40, True),  # the same suffix twice: each runs once
        (6, "ending", "어", "X", 1, False),  # inactive
        (7, "other", "가", "", 1, True),  # unknown stage
    ]
    df = spark.createDataFrame(rows, "rule_id int, stage string, suffix string, replacement string, priority int, active boolean")
    by_priority = load_rules(df)
    assert [r.rule_id for r in by_priority.particles] == [2, 1]
    assert [r.rule_id for r in by_priority.endings] == [4, 3, 5]
    by_id = load_rules(df, "rule_id")
    assert [r.rule_id for r in by_id.endings] == [3, 4, 5]
    q = spark.createDataFrame([("공부해요",)], "t string")
    assert q.select(text.normalise(F.col("t"), by_priority)).first()[0] == "공부하다"
    assert q.select(text.normalise(F.col("t"), by_id)).first()[0] == "공부해다"


def test_special_characters_in_rules(spark):
    # suffixes and replacements that are regex or replacement metacharacters
    rules = RuleSet(
        (SuffixRule(1, PARTICLE, "$.", "\\1", 1),),
        (SuffixRule(2, ENDING, "a+", "$0", 1), SuffixRule(3, ENDING, "x y", "z", 2)),
    )
    df = spark.createDataFrame([("b$. ca+ x y",)], "t string")
    assert df.select(text.normalise(F.col("t"), rules)).first()[0] == "b\\1 c$0 x y"


def test_only_plain_space_separates_words(spark):
    rules = RuleSet((SuffixRule(1, PARTICLE, "가", "", 1),), ())
    df = spark.createDataFrame([("나가\t나가　나가 ",)], "t string")
    # tab and ideographic space are part of words; the trailing space is trimmed first
    assert df.select(text.normalise(F.col("t"), rules)).first()[0] == "나가\t나가　나"


def test_a_replacement_may_split_a_word(spark):
    rules = RuleSet((SuffixRule(1, PARTICLE, "b", "x c", 1), SuffixRule(2, PARTICLE, "x", "y", 2), SuffixRule(3, PARTICLE, "", "!", 3)), ())
    df = spark.createDataFrame([("ab  b",)], "t string")
    assert df.select(text.normalise(F.col("t"), rules)).first()[0] == "ay! c! ! y! c!"


def test_a_filter_does_not_repeat_the_rules(spark):
    df = spark.createDataFrame([("집으로",)], "t string").withColumn("n", text.normalise(F.col("t"), few_rules()))
    plan = df.filter("n <> t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rewrite_texts(") == 1 and "regexp_replace" not in plan


F3 = [
    ("", [""], [""]),
    (" ", [], [""]),
    ("A  b ", ["a", "", "b"], ["A", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a\tb\nc", ["a", "b", "c"], ["a", "\t", "b", "\n", "c"]),
    ("열😀", ["열😀"], ["열", "😀"]),
    ("x　y ", ["x　y "], ["x", "　", "y", " "]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(F3)], "id long, t string")
    got = df.select("id", text.word_tokens(F.col("t")).alias("w"), text.char_tokens(F.col("t")).alias("c")).orderBy("id").collect()
    for row, (_, words, chars) in zip(got, F3):
        assert row.w == words
        assert row.c == chars


F4 = {"": 372, "a": 467, "b": 165, "ab": 919, "abc": 976, "pain": 473, "fever": 518, "é": 903, "열": 80, "두통": 382}


def test_hash_buckets(spark):
    df = spark.createDataFrame([(t,) for t in F4], "term string").withColumn("toks", F.array("term"))
    got = features.hashed_counts(df, "toks", 1000, "h").select("term", F.col("h.indices")[0].alias("b")).collect()
    assert {r.term: r.b for r in got} == F4


def test_exit_flag(spark):
    df = spark.createDataFrame([("종료",), ("종료 ",), (None,), ("종료.",)], "t string")
    got = [r[0] for r in df.select(text.exit_flag(F.col("t"), "종료")).collect()]
    assert got == [True, False, False, False]
