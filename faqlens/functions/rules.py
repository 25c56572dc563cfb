"""Suffix rules: the ordered (suffix, replacement) lists that normalise Korean text.

Rules come from a small configuration table (``rule_id, stage, suffix, replacement,
priority, active``). They are read once on the driver, because they become literal
patterns inside native Spark expressions; the table is configuration, so its size is
checked rather than assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTICLE = "particle"
ENDING = "ending"
STAGES = (PARTICLE, ENDING)

# The rule table is configuration; refuse anything that is clearly data.
MAX_RULES = 10_000


@dataclass(frozen=True)
class SuffixRule:
    rule_id: int
    stage: str
    suffix: str
    replacement: str  # "" when the table holds null
    priority: int


@dataclass(frozen=True)
class RuleSet:
    """Active rules of each stage, in the order they are applied."""

    particles: tuple[SuffixRule, ...]
    endings: tuple[SuffixRule, ...]
    order: str = "priority"

    def stage(self, name: str) -> tuple[SuffixRule, ...]:
        return self.particles if name == PARTICLE else self.endings

    @property
    def all_rules(self) -> tuple[SuffixRule, ...]:
        return self.particles + self.endings

    def to_rows(self) -> list[tuple]:
        """Rows ``(position, rule_id, stage, suffix, replacement, priority)`` for saving."""
        return [
            (i, r.rule_id, r.stage, r.suffix, r.replacement, r.priority)
            for i, r in enumerate(self.all_rules)
        ]

    @classmethod
    def from_rows(cls, rows, order: str = "priority") -> "RuleSet":
        rows = sorted(rows, key=lambda r: r[0])
        rules = [SuffixRule(int(r[1]), r[2], r[3], r[4] or "", int(r[5])) for r in rows]
        return cls(
            tuple(r for r in rules if r.stage == PARTICLE),
            tuple(r for r in rules if r.stage == ENDING),
            order,
        )

    @classmethod
    def empty(cls) -> "RuleSet":
        return cls((), ())


def _sort_key(order: str):
    if order == "priority":
        return lambda r: (r.priority, r.rule_id)
    if order == "rule_id":
        return lambda r: r.rule_id
    raise ValueError(f"unknown rule order {order!r}; use 'priority' or 'rule_id'")


def load_rules(rules_df: DataFrame, order: str = "priority") -> RuleSet:
    """Read the active rules of a rule table, ordered per stage.

    ``order='priority'`` sorts by ascending priority, ties by rule_id; ``order='rule_id'``
    sorts by rule_id alone. Inactive rows and rows of an unknown stage are ignored.
    Duplicate suffixes are kept: each rule runs once in turn.
    """
    key = _sort_key(order)
    rows = (
        rules_df.filter(F.col("active") & F.col("stage").isin(*STAGES))
        .select("rule_id", "stage", "suffix", "replacement", "priority")
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"suffix rule table has more than {MAX_RULES} active rules")
    rules = [
        SuffixRule(
            int(r["rule_id"]),
            r["stage"],
            r["suffix"] if r["suffix"] is not None else "",
            r["replacement"] if r["replacement"] is not None else "",
            int(r["priority"]) if r["priority"] is not None else 0,
        )
        for r in rows
    ]
    return RuleSet(
        tuple(sorted((r for r in rules if r.stage == PARTICLE), key=key)),
        tuple(sorted((r for r in rules if r.stage == ENDING), key=key)),
        order,
    )
