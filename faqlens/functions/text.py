"""Column expressions for normalisation and tokenisation.

Tokenisation is made of native Spark expressions (``regexp_replace``, ``split``, ``lower``). The
suffix rules run in an Arrow function that works out each word once: texts share most of their
words, and a chain of one ``regexp_replace`` per rule would search every text anew for each rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faqlens.functions.rules import RuleSet, SuffixRule

#: Words whose rewritten form a task remembers, about 20 MB.
KNOWN_WORDS = 100_000

_REGEX_META = set("\\^$.|?*+()[]{}-&~#<>=!:,/\"'%@`;")


def _regex_literal(text: str) -> str:
    """Java-regex literal for ``text``: ASCII metacharacters escaped, others kept."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in text)


def _replacement_literal(text: str) -> str:
    """Java replacement string that inserts ``text`` verbatim."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def suffix_pattern(rule: SuffixRule) -> str:
    """Regex matching the rule's suffix at the end of a U+0020-separated word."""
    return _regex_literal(rule.suffix) + r"(?= |\z)"


def rule_applies(rule: SuffixRule) -> bool:
    # Words never contain U+0020, so a suffix containing one can never match.
    return " " not in rule.suffix


def apply_rule(col: Column, rule: SuffixRule) -> Column:
    """Replace the rule's suffix at the end of every word, once per word."""
    if not rule_applies(rule):
        return col
    return F.regexp_replace(col, suffix_pattern(rule), _replacement_literal(rule.replacement))


def stage_start(col: Column) -> Column:
    """Each stage first drops trailing U+0020 characters (``rtrim`` trims only those)."""
    return F.rtrim(col)


def _word_rewriter(rules: tuple[SuffixRule, ...]) -> Callable[[str], str]:
    """Applies one stage's rules, in order, to a word."""
    changes = [(rule.suffix, rule.replacement) for rule in rules if rule_applies(rule)]

    @lru_cache(KNOWN_WORDS)
    def rewrite(word: str) -> str:
        for suffix, new in changes:
            if suffix in word:
                # A replacement may hold a space, which makes two words of one.
                word = " ".join(w[: len(w) - len(suffix)] + new if w.endswith(suffix) else w for w in word.split(" "))
        return word

    return rewrite


def _apply_stages(col: Column, *stages: tuple[SuffixRule, ...]) -> Column:
    """Each stage drops trailing spaces, then applies its rules to every word. Null stays null."""

    def rewrite_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rewriters = [_word_rewriter(rules) for rules in stages]
        for batch in batches:
            texts = batch.to_pylist()
            for rewrite in rewriters:
                texts = [None if t is None else " ".join(map(rewrite, t.rstrip(" ").split(" "))) for t in texts]
            yield pa.array(texts, pa.string())

    # Spark repeats a deterministic function in every filter and column that uses its result.
    return F.arrow_udf(rewrite_texts, "string").asNondeterministic()(col)


def strip_particles(col: Column, rules: RuleSet) -> Column:
    return _apply_stages(col, rules.particles)


def stem_endings(col: Column, rules: RuleSet) -> Column:
    return _apply_stages(col, rules.endings)


def normalise(col: Column, rules: RuleSet) -> Column:
    """Particle stage, then ending stage. Null stays null."""
    return _apply_stages(col, rules.particles, rules.endings)


def fold_case(col: Column) -> Column:
    """Locale-independent lower-casing, as applied to incoming questions."""
    return F.lower(col)


def word_tokens(col: Column) -> Column:
    """Lower-case, drop trailing whitespace, split on each whitespace character.

    Whitespace is exactly space, tab, line feed, vertical tab, form feed and carriage
    return (Java's ``\\s``). Inner and leading empty tokens are kept; ``''`` gives
    ``['']`` and a non-empty all-whitespace text gives ``[]``.
    """
    lowered = F.lower(col)
    stripped = F.regexp_replace(lowered, r"\s+\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(
            (F.length(lowered) > 0) & (F.length(stripped) == 0),
            F.array().cast("array<string>"),
        )
        .otherwise(F.split(stripped, r"\s", -1))
    )


def char_tokens(col: Column) -> Column:
    """Delete U+0020 and split the rest into code points; empty text gives ``['']``."""
    return F.split(F.replace(col, F.lit(" "), F.lit("")), "", -1)


def exit_flag(text: Column, exit_word: str) -> Column:
    """True when the lower-cased text equals the exit word exactly; null text is no exit."""
    return F.coalesce(F.lower(text) == F.lit(exit_word), F.lit(False))
