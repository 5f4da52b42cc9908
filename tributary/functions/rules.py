"""Threshold-rule predicates and the ordered labelling expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.readings import reading
from tributary.presets import Rule


def bound_holds(value: Column, lo: float | None, hi: float | None) -> Column:
    """``lo <= value <= hi`` with open ends for None; a null value fails."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (value <= F.lit(float(hi)))
    if lo is None and hi is None:
        cond = value.isNotNull()
    return F.coalesce(cond, F.lit(False))


def rule_holds(rule: Rule, value_of: Callable[[str], Column] = reading) -> Column:
    """True when every bound of the rule holds; never null."""
    cond = F.lit(True)
    for name, (lo, hi) in rule.bounds.items():
        cond = cond & bound_holds(value_of(name), lo, hi)
    return cond


def label_expression(
    rules: Sequence[Rule] = presets.DRINKING_SOURCE_RULES,
    value_of: Callable[[str], Column] = reading,
    default: int | None = None,
) -> Column:
    """Class code of the first rule that holds, else ``default``.

    A rule without bounds always holds, so a catch-all last rule makes the
    result total.
    """
    expr = None
    for rule in rules:
        cond = rule_holds(rule, value_of)
        expr = F.when(cond, F.lit(rule.class_code)) if expr is None else expr.when(cond, F.lit(rule.class_code))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default).cast("int")).cast("int")


def rule_columns(rules: Sequence[Rule]) -> list[str]:
    """Columns the rules read, in first-use order."""
    seen: list[str] = []
    for rule in rules:
        for name in rule.bounds:
            if name not in seen:
                seen.append(name)
    return seen
