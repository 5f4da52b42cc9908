"""Running sums and exact quantiles of groups of any size.

A window over a whole group would hold it in one task.  Here each group is cut
into stretches of neighbouring values: sums run inside a stretch, and every
stretch is handed what those before it add up to.  The cuts come from a sketch of
the values; they only deal out the work, so results are exact wherever they fall.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCHES = 256
ROWS_PER_STRETCH = 250_000


def value_cuts(rows: DataFrame, columns: Sequence[str], per_stretch: int = ROWS_PER_STRETCH) -> dict[str, list[float]]:
    """For each column the values that leave at least ``per_stretch`` rows between them, up to ``STRETCHES - 1`` of them."""
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    if not columns:
        return {}
    found = rows.agg(F.count("*").alias("n"), *(F.percentile_approx(F.col(c).cast("double"), shares, 10 * STRETCHES).alias(f"c{i}")
                                                for i, c in enumerate(columns))).first()
    step = math.ceil(STRETCHES * per_stretch / max(found["n"], 1))
    return {c: sorted(set((found[f"c{i}"] or ())[step - 1::step])) for i, c in enumerate(columns)}


def _count_upto(value: Column, cuts: Sequence[float], before: int = 0) -> Column:
    """``before`` and the number of sorted ``cuts`` up to ``value``, by halving."""
    if not cuts:
        return F.lit(before)
    middle = len(cuts) // 2
    return (F.when(value < cuts[middle], _count_upto(value, cuts[:middle], before))
            .otherwise(_count_upto(value, cuts[middle + 1:], before + middle + 1)))


def stretch_of(value: Column, cuts: Mapping[str, Sequence[float]], name: Column) -> Column:
    """The number of the stretch that ``value`` of the column called ``name`` lies in."""
    return F.coalesce(*(F.when(name == c, _count_upto(value, at)) for c, at in cuts.items() if at), F.lit(0))


def running_sums(rows: DataFrame, keys: Sequence[str], value: str, stretch: str, sums: Sequence[str]) -> DataFrame:
    """``rows`` with what the columns ``sums`` add up to, in the order of ``value`` in each group.

    For a column c, ``c_upto`` is the sum up to and with the row and ``c_total`` that
    of the group.  ``next_value`` is the group's next value, null after the last.
    ``rows`` has one row per group and value, and no null in ``keys`` or ``value``.
    """
    order = Window.partitionBy(*keys).orderBy(stretch)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    per_stretch = rows.groupBy(*keys, stretch).agg(*(F.sum(c).alias(c) for c in sums), F.min(value).alias("first"))
    carried = per_stretch.select(
        *keys, stretch, F.lead("first").over(order).alias("_following"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums),
        *(F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total") for c in sums))
    inside = Window.partitionBy(*keys, stretch).orderBy(value)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("*", F.lead(value).over(inside).alias("_next"), *(F.sum(c).over(upto).alias(f"_{c}_here") for c in sums))
            .join(carried, [*keys, stretch])
            .select(*rows.columns, F.coalesce("_next", "_following").alias("next_value"),
                    *((F.col(f"_{c}_here") + F.col(f"_{c}_before")).alias(f"{c}_upto") for c in sums), *(f"{c}_total" for c in sums)))


def exact_quantiles(values: DataFrame, keys: Sequence[str], shares: Sequence[float], cuts: Mapping[str, Sequence[float]],
                    name: Column) -> DataFrame:
    """(keys, ``n_values``, ``quantiles``) of the non-null ``value`` in each group.

    A quantile p is the value at position p * (n - 1) of the sorted values, from
    0, in proportion between two neighbours.  ``cuts`` are those of
    :func:`value_cuts`, by the ``name`` that a row's value belongs to.
    """
    counted = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return quantiles_of_counts(counted, keys, shares, cuts, name)


def quantiles_of_counts(counted: DataFrame, keys: Sequence[str], shares: Sequence[float], cuts: Mapping[str, Sequence[float]],
                        name: Column) -> DataFrame:
    """:func:`exact_quantiles` of values counted before: one row per group and ``value``, that occurs ``n`` times."""
    placed = running_sums(counted.withColumn("stretch", stretch_of(F.col("value"), cuts, name)), keys, "value", "stretch", ["n"])
    found = []
    for i, share in enumerate(shares):
        place = F.lit(float(share)) * (F.col("n_total") - 1)
        for end, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            here = (F.col("n_upto") > rank) & (F.col("n_upto") - F.col("n") <= rank)
            found.append(F.max(F.when(here, F.col("value"))).alias(f"{end}{i}"))
        found.append(F.max(place - F.floor(place)).alias(f"part{i}"))

    def between(i: int) -> Column:
        low, high, part = F.col(f"low{i}"), F.col(f"high{i}"), F.col(f"part{i}")
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return placed.groupBy(*keys).agg(F.max("n_total").alias("n_values"), *found).select(
        *keys, "n_values", F.array(*(between(i) for i in range(len(shares)))).alias("quantiles"))
