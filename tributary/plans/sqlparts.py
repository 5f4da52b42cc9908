"""SQL fragments for the DuckDB statements that state what jobs return.

The reference SQL of a job is plain DuckDB-compatible SQL over views named
after the tables.  These helpers spell the shared pieces (current versions,
the number rule, the class rules) once, from the same presets the Spark
expressions use.
"""

from __future__ import annotations

from collections.abc import Sequence

from tributary import presets
from tributary.functions.readings import NUMBER_PATTERN

SQL_INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"


def current_cte(name: str = "cur", source: str = "water_samples") -> str:
    """A CTE with the current version of every sample."""
    return (
        f"{name} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
        f"PARTITION BY sample_id ORDER BY loaded_at DESC, batch_id DESC) AS _rn FROM {source}) WHERE _rn = 1)"
    )


def stripped_sql(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def number_sql(col: str) -> str:
    s = stripped_sql(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match({s}, '{SQL_INFINITY_PATTERN}') THEN "
        f"(CASE WHEN starts_with({s}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"
    )


def is_number_sql(col: str) -> str:
    s = stripped_sql(col)
    return f"(regexp_full_match({s}, '{NUMBER_PATTERN}') OR regexp_full_match({s}, '{SQL_INFINITY_PATTERN}'))"


def reading_sql(name: str) -> str:
    """A column as a double, as :func:`tributary.functions.readings.reading`."""
    if name in presets.TEXT_READINGS:
        sub = presets.BELOW_DETECTION_VALUES.get(name)
        parsed = number_sql(name)
        if sub is None:
            return parsed
        return f"(CASE WHEN {name} = 'BDL' THEN {float(sub)!r} ELSE {parsed} END)"
    return f"(CASE WHEN isnan({name}::DOUBLE) THEN NULL ELSE {name}::DOUBLE END)"


def rule_sql(rule: presets.Rule) -> str:
    parts = []
    for name, (lo, hi) in rule.bounds.items():
        v = reading_sql(name)
        if lo is not None:
            parts.append(f"COALESCE({v} >= {float(lo)!r}, FALSE)")
        if hi is not None:
            parts.append(f"COALESCE({v} <= {float(hi)!r}, FALSE)")
    return "(" + (" AND ".join(parts) if parts else "TRUE") + ")"


def label_sql(rules: Sequence[presets.Rule] = presets.DRINKING_SOURCE_RULES) -> str:
    whens = " ".join(f"WHEN {rule_sql(r)} THEN {r.class_code}" for r in rules)
    return f"(CASE {whens} END)::INTEGER"


def cleaned_cte(name: str = "cleaned", current: str = "cur") -> str:
    """A CTE with the cleaned, labelled current samples."""
    feats = ", ".join(f"{reading_sql(c)} AS {c}" for c in presets.NUMERIC_FEATURES)
    return (f"{name} AS (SELECT sample_id, water_body_type, state_name, {feats}, "
            f"{label_sql()} AS water_quality FROM {current})")
