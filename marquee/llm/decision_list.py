"""Ordered rules of threshold conditions, learned by sequential covering."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Row = tuple[dict[str, float], bool]  # measures, and whether the row is of the class that rules look for


@dataclass(frozen=True)
class Condition:
    """A measure at or above (or below) a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, measures: dict[str, float]) -> bool:
        value = measures[self.measure]
        return value >= self.threshold if self.above else value < self.threshold

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: list[Row]) -> list[Row]:
    return [row for row in rows if all(c.holds(row[0]) for c in rule)]


def _best_condition(rows: list[Row]) -> Condition | None:
    """The condition that gains most: wanted rows kept, times the growth of their share in bits."""
    wanted, total = sum(mark for _, mark in rows), len(rows)
    best = (0.0, None)
    for measure in sorted(rows[0][0]):
        ordered = sorted(((m[measure], mark) for m, mark in rows))
        below = 0
        for i in range(1, total):
            below += ordered[i - 1][1]
            if ordered[i][0] == ordered[i - 1][0]:
                continue
            for above, kept, size in ((True, wanted - below, total - i), (False, below, i)):
                if kept:
                    gain = kept * (math.log2(kept / size) - math.log2(wanted / total))
                    if gain > best[0] + 1e-9:
                        middle = (ordered[i][0] + ordered[i - 1][0]) / 2
                        best = (gain, Condition(measure, above, middle))
    return best[1]


def grow(rows: list[Row], most: int = 4) -> Rule:
    """Add conditions until only wanted rows are covered or nothing is gained."""
    rule: Rule = ()
    while len(rule) < most and any(mark for _, mark in rows) and not all(mark for _, mark in rows):
        condition = _best_condition(rows)
        if condition is None:
            break
        rule, rows = (*rule, condition), covered((condition,), rows)
    return rule


def precision(rule: Rule, rows: list[Row]) -> tuple[float, int]:
    """Share of wanted rows among those covered, leaning to one half for few rows, and their number."""
    marks = [mark for _, mark in covered(rule, rows)]
    return (sum(marks) + 1) / (len(marks) + 2), len(marks)


def prune(rule: Rule, rows: list[Row]) -> Rule:
    """Drop final conditions as long as rows that the rule was not grown on do not speak against it."""
    shorter = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(shorter, key=lambda r: (round(precision(r, rows)[0], 3), -len(r)), default=())


def learn(rows: list[Row], least_precision: float = 0.85, most_rules: int = 12) -> list[Rule]:
    """Rules for the wanted rows, each grown on two thirds of what earlier rules left and pruned on the rest.

    A rule that is not right in ``least_precision`` of the rows it covers ends the list, so doubtful
    rows are left alone. Without wanted rows there are no rules.
    """
    rules: list[Rule] = []
    while len(rules) < most_rules and any(mark for _, mark in rows):
        growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule = prune(grow(growing), pruning)
        if not rule or precision(rule, pruning)[0] < least_precision or precision(rule, rows)[0] < least_precision:
            break
        rules.append(rule)
        rows = [row for row in rows if not all(c.holds(row[0]) for c in rule)]
    return rules


def first_match(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """Number of the first rule that holds, from 1, as one conditional expression; 0 where none does."""
    if not rules:
        return F.lit(0)
    found = None
    for number, rule in enumerate(rules, 1):
        condition = rule[0].column(measures)
        for further in rule[1:]:
            condition = condition & further.column(measures)
        found = F.when(condition, number) if found is None else found.when(condition, number)
    return found.otherwise(0)
