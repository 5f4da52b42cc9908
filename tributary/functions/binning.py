"""Bin numbers from exact edge comparisons.

Dividing by the bin width can land a value that sits on an edge in the
neighbouring bin; these helpers compute the quotient and then correct it
against the edges ``lo + i * w`` computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Bin 0..n-1 of [lo, hi] cut into ``n_bins`` equal, left-closed bins.

    The last bin also holds ``hi``.  When ``lo == hi`` the range widens by
    0.5 on each side.  Use with :func:`widened_range` for the edges.
    """
    lo2, hi2 = widened_range(lo, hi)
    w = (hi2 - lo2) / F.lit(float(n_bins))
    raw = F.floor((x - lo2) / w).cast("int")
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    down = F.when((guess > 0) & (x < lo2 + guess.cast("double") * w), guess - 1).otherwise(guess)
    up = F.when((down < n_bins - 1) & (x >= lo2 + (down + 1).cast("double") * w), down + 1).otherwise(down)
    return up


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """(lo, hi), widened by 0.5 each way when the range is a single point."""
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo),
            F.when(same, hi + F.lit(0.5)).otherwise(hi))


def edges_below(x: Column, edges: list[float]) -> Column:
    """How many of the given edges are strictly below ``x`` (right-closed bins)."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return total.cast("int")


def calibration_edges(n_bins: int = 10) -> list[float]:
    """Inner edges ``i / n_bins`` for i = 1..n-1, as i * (1/n) in double."""
    step = 1.0 / n_bins
    return [i * step for i in range(1, n_bins)]
