"""Expressions that turn stored readings into doubles.

Text readings arrive with junk: padded numbers, thousands separators,
'<1'-style bounds, 'NaN', '-', 'BDL'.  A value counts as a number only when,
stripped of surrounding white space, it is a plain decimal (optional sign,
digits before and/or after one point, optional exponent) or 'inf'/'infinity'
in any case.  Spark's own cast accepts more ('1d', 'NaN'), so it runs only
behind the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary import presets

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"
EDGE_WHITESPACE = r"^\s+|\s+$"
# Only texts like these can still be numbers when NUMBER_PATTERN fails on them as they are.
PADDED_OR_INFINITE = r"^\s|\s$|[iI][nN][fF]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: str | Column) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def is_number_text(c: str | Column) -> Column:
    """True when the text parses under the number rule; null for null."""
    s = stripped(c)
    return s.rlike(NUMBER_PATTERN) | s.rlike(INFINITY_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Text to double under the number rule; anything else is null.

    Most texts are plain numbers, which one pattern settles; only the others are stripped.
    """
    plain, s = _col(c), stripped(c)
    padded = (
        F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .when(s.rlike(INFINITY_PATTERN),
              F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("double")).when(plain.rlike(PADDED_OR_INFINITE), padded)


def parse_reading(c: str | Column, below_detection: float | None = None) -> Column:
    """Parse a text reading, mapping an exact 'BDL' to ``below_detection``.

    With no substitution value, 'BDL' is missing like any other junk.
    """
    col = _col(c)
    parsed = parse_number(col)
    if below_detection is None:
        return parsed
    return F.when(col == F.lit(presets.BELOW_DETECTION_TOKEN), F.lit(float(below_detection))).otherwise(parsed)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so comparisons and aggregates skip it."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def reading(name: str, below_detection: dict[str, float] | None = None) -> Column:
    """A sample column as a double: text readings parsed, doubles NaN-free.

    ``below_detection`` maps column names to their 'BDL' substitute; the
    study's values are the default.
    """
    subs = presets.BELOW_DETECTION_VALUES if below_detection is None else below_detection
    if name in presets.TEXT_READINGS:
        return parse_reading(name, subs.get(name))
    return nan_to_null(F.col(name).try_cast("double"))


def text_reading(name: str) -> Column:
    """A column of a raw export, where every reading is text, as a double."""
    return parse_reading(name, presets.BELOW_DETECTION_VALUES.get(name))
