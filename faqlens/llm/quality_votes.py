"""Judge document quality from rules that vote, weighted by how far each can be trusted.

Every rule looks at one property of a text and votes that it is junk, votes that it is sound,
or abstains. No rule decides alone and none needs labels: expectation-maximisation over the
votes on all documents that pass the base limits estimates how often each rule recognises junk and how often it passes sound
text, and a document's votes then give the probability that it is sound.

A null or empty text has no words; such texts and others under the base limits are never
kept. Rows may repeat and ids may be null; only ``doc_id`` and ``text`` are read. Everything
here is DataFrame functions but for the estimate itself, which sees only the counts of vote
combinations, of which there are at most three to the power of the rules.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.sources.storage import materialize

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = string.punctuation + string.digits
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
KEEP_FROM = 0.5
EM_STEPS = 200

#: name, value, from where it votes junk, up to where it votes sound; between, it abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.1, 0.05),
    ("letters", "n_marks / word_chars", 0.15, 0.08),
    ("repeats", "n_repeat_words / n_words", 0.2, 0.05),
    ("lines", "n_dup_lines / n_lines", 0.3, 0.1),
    ("variety", "1 - n_distinct_words / n_words", 0.8, 0.6),
    ("endings", "abs(ln((n_endings + 0.5) / n_words) - ln(0.08))", 2.5, 1.5),
    ("word_size", "abs(word_chars / n_words - 6)", 4.0, 2.0),
)


def text_metrics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words that lie in any run of eight words found twice or more
    in the text. Only texts with such a run pay for locating it.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _outside("text", SPACES).alias("word_chars"),
        (F.length("text") - _outside("text", SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("text") - _outside("text", MARKS)).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"[.!?][\x20\x09-\x0D]")).alias("n_endings"),
        lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    run = lambda at: F.xxhash64(*(F.get("hashes", at + k) for k in range(WINDOW)))
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW))
    runs = counted.select("*", F.transform(starts, run).alias("runs"))
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))))
    located = runs.select("*", ordered.alias("ordered"))
    twice = lambda one, k: (one["run"] == F.get("ordered", k - 1)["run"]) | (one["run"] == F.get("ordered", k + 1)["run"])
    # A null neighbour beyond either end must not hide a match on the other side.
    again = located.select("*", F.sort_array(F.transform(F.filter("ordered", lambda one, k: F.coalesce(twice(one, k), F.lit(False))), lambda one: one["at"])).alias("again"))
    covered = F.transform("again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - at, F.lit(WINDOW))))
    return again.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, one: total + one), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_distinct_words",
        "n_endings",
        "n_marks",
    )


def _outside(column: str, characters: str) -> Column:
    """Code points of a text that are none of ``characters``."""
    return F.length(F.translate(column, characters, "")).cast("long")


def votes(metrics: DataFrame) -> DataFrame:
    """``metrics`` with a column per rule: -1 junk, 1 sound, 0 abstains."""
    of = {name: F.when(F.expr(value) >= junk, -1).when(F.expr(value) <= sound, 1).otherwise(0) for name, value, junk, sound in RULES}
    return metrics.withColumns({f"vote_{name}": F.when(F.col("n_words") > 0, vote).otherwise(0) for name, vote in of.items()})


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Share of sound documents, and per rule how often it passes sound text and junk.

    ``patterns`` are vote combinations with their counts. Estimates start from rules that are
    mostly right, and stay off 0 and 1, so that no single vote settles a case.
    """
    rules = len(RULES)
    share, passes = 0.8, [(0.95, 0.5)] * rules
    for _ in range(EM_STEPS):
        sound_total = total = 0.0
        sums = [[1.9, 2.0, 1.0, 2.0] for _ in range(rules)]
        for pattern, count in patterns:
            p = count * posterior(pattern, share, passes)
            sound_total, total = sound_total + p, total + count
            for one, vote in zip(sums, pattern):
                if vote:
                    one[0] += p * (vote > 0)
                    one[1] += p
                    one[2] += (count - p) * (vote > 0)
                    one[3] += count - p
        share = (sound_total + 0.8) / (total + 1)
        passes = [(min(a / b, 0.999), min(max(c / d, 0.001), 0.999)) for a, b, c, d in sums]
    return share, passes


def posterior(pattern: tuple[int, ...], share: float, passes: list[tuple[float, float]]) -> float:
    """Probability that a document with these votes is sound."""
    odds = math.log(share / (1 - share)) + sum(_weight(vote, *one) for vote, one in zip(pattern, passes))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _weight(vote: int, if_sound: float, if_junk: float) -> float:
    if vote == 0:
        return 0.0
    return math.log(if_sound / if_junk) if vote > 0 else math.log((1 - if_sound) / (1 - if_junk))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Metrics, ``base_failed``, ``quality`` (probability that a text is sound) and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = materialize(votes(text_metrics(docs)).withColumn("base_failed", failed))
    names = [f"vote_{rule[0]}" for rule in RULES]
    patterns = [(tuple(row[:-1]), row[-1]) for row in judged.filter("not base_failed").groupBy(*names).count().collect()]
    share, passes = estimate_accuracies(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for name, one in zip(names, passes):
        odds += F.when(F.col(name) > 0, _weight(1, *one)).when(F.col(name) < 0, _weight(-1, *one)).otherwise(0.0)
    return judged.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).alias("kept"),
        "quality",
        *names,
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
