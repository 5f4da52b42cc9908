"""Running sums and quantiles of groups that spread over several tasks."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.operators import running


@pytest.fixture(scope="module")
def values(spark):
    pick = random.Random(8)
    rows = [("hot", round(pick.gauss(0, 3), 3)) for _ in range(4000)] + [("hot", 1.5)] * 3000
    rows += [("few", float(i)) for i in range(4)] + [("one", 7.0), ("none", None), ("edge", float("inf")), ("edge", float("inf")), ("edge", 2.0)]
    pick.shuffle(rows)
    return rows, spark.createDataFrame(rows, "name string, value double").repartition(6)


@pytest.mark.parametrize("per_stretch", [10_000, 1500, 100])
def test_quantiles_equal_those_of_sorted_values(values, per_stretch):
    rows, frame = values
    cuts = running.value_cuts(frame, ["value"], per_stretch)
    assert len(cuts["value"]) <= len(rows) / per_stretch and (per_stretch > 5000 or cuts["value"])
    shares = [0, 0.25, 0.5, 0.9, 1]
    got = {r["name"]: (r["n_values"], r["quantiles"]) for r in
           running.exact_quantiles(frame, ["name"], shares, cuts, F.lit("value")).collect()}
    assert set(got) == {"hot", "few", "one", "edge"}
    for name in ("hot", "few", "one"):
        own = [v for n, v in rows if n == name]
        assert got[name][0] == len(own) and got[name][1] == pytest.approx(np.quantile(own, shares).tolist(), abs=1e-12)
    assert got["edge"][1][2:] == [float("inf")] * 3


def test_running_sums_cross_the_cuts(values):
    rows, frame = values
    counted = (frame.where("value is not null").groupBy("name", "value").agg(F.count("*").alias("n"))
               .withColumn("stretch", running.stretch_of(F.col("value"), {"value": [-1.0, 0.0, 1.5, 2.0]}, F.lit("value"))))
    got = {(r["name"], r["value"]): (r["n_upto"], r["n_total"], r["next_value"]) for r in
           running.running_sums(counted, ["name"], "value", "stretch", ["n"]).collect()}
    for name in ("hot", "few", "one", "edge"):
        own = sorted(Counter(v for n, v in rows if n == name).items())
        so_far = 0
        for (value, n), after in zip(own, [v for v, _ in own[1:]] + [None]):
            so_far += n
            assert got[name, value] == (so_far, sum(n for _, n in own), after)
    assert counted.where("name = 'hot'").select("stretch").distinct().count() == 5
