"""Linear SHAP: per feature, contributions are centred on the explained rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.operators import shap
from tributary.plans import model_jobs


def test_contributions_are_coefficient_times_deviation(spark):
    rows = spark.createDataFrame([(1, 1.0, 10.0), (2, 3.0, 10.0), (3, 5.0, 40.0)], "sample_id bigint, a double, b double")
    got = {(r.sample_id, r.feature): r.shap
           for r in shap.linear_shap(rows, {"a": 2.0, "b": -0.5}, {"a": 3.0, "b": 20.0}).collect()}
    assert got == {(1, "a"): -4.0, (2, "a"): 0.0, (3, "a"): 4.0, (1, "b"): 5.0, (2, "b"): 5.0, (3, "b"): -10.0}


def test_job_contributions_average_to_zero(spark, sf_small):
    out = model_jobs.linear_shap(spark, sf_small)
    stats = out.groupBy("feature").agg(F.avg("shap").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert len(stats) == 5
    n = stats[0].n
    for r in stats:
        assert r.n == n
        assert r.m == pytest.approx(0.0, abs=1e-9)
