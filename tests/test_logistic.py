"""Logistic regression against plain gradient descent on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.operators import features, logistic

NUMERIC, CATEGORICAL = ["x0", "x1"], ["kind"]


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(5)
    n = 600
    x = rng.normal(size=(n, 2)) * [1, 50] + [0, 300]
    kind = rng.choice(["a", "b", "c"], n)
    score = np.stack([x[:, 0] * 0, x[:, 0] + (kind == "a"), (x[:, 1] - 300) / 40 - (kind == "b")], axis=1)
    y = (score + rng.gumbel(size=(n, 3))).argmax(axis=1)
    return x, kind, y, rng.integers(-1, 3, n)


@pytest.fixture(scope="module")
def rows(spark, made_up):
    x, kind, y, fold = made_up
    plain = [(i, float(a), float(b), str(k), int(c), int(f)) for i, ((a, b), k, c, f) in enumerate(zip(x, kind, y, fold))]
    plain += [(9000, None, float("inf"), None, 1, 0), (9001, float("nan"), 1.0, "new", 0, -1)]
    frame = spark.createDataFrame(plain, "sample_id long, x0 double, x1 double, kind string, water_quality int, fold int").replace(float("nan"), None)
    vocabulary = features.fit_vocabulary(frame.where("fold >= 0"), NUMERIC, CATEGORICAL)
    return logistic.encode(frame, vocabulary, NUMERIC, CATEGORICAL, ["sample_id", "water_quality", "fold"]).cache(), vocabulary


def _least_loss(x, y):
    """The weighted mean log loss after many small steps downhill."""
    weights = (len(y) / (3 * np.bincount(y)))[y]
    coef = np.zeros((x.shape[1], 3))
    for _ in range(20000):
        scores = x @ coef
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        coef -= 0.5 * x.T @ (weights[:, None] * (p - np.eye(3)[y])) / len(y)
    return -(weights * np.log(p[np.arange(len(y)), y])).sum() / weights.sum()


def test_loss_is_within_the_gap_of_the_least(rows, made_up):
    frame, _ = rows
    fits = logistic.fit_logistic(frame.where("sample_id < 9000"), 5, NUMERIC, CATEGORICAL, [-1, 0, 1, 2])
    x, kind, y, fold = made_up
    design = np.column_stack([x[:, 0], (x[:, 1] - 300) / 50, np.ones(len(y)), *(kind == k for k in "abc")]).astype(float)
    for held_out, fit in fits.items():
        own = (fold != held_out) & (fold >= 0)
        assert fit.gap <= 1e-4 and fit.loss == pytest.approx(_least_loss(design[own], y[own]), abs=1e-3)


def test_each_row_is_scored_by_a_fit_that_never_saw_it(rows):
    frame, _ = rows
    before = logistic.fit_logistic(frame, 5, NUMERIC, CATEGORICAL, [-1, 0])
    changed = frame.withColumn("water_quality", F.when(F.col("fold").isin(-1, 0), 0).otherwise(F.col("water_quality")))
    after = logistic.fit_logistic(changed, 5, NUMERIC, CATEGORICAL, [0])
    assert np.allclose(before[0].coefficients, after[0].coefficients)
    got = logistic.score(frame, before, NUMERIC, CATEGORICAL).toPandas()
    assert set(got["fold"]) == {-1, 0} and {9000, 9001} <= set(got["sample_id"])
    shares = got[["proba_0", "proba_1", "proba_2"]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1) and (shares.argmax(axis=1) == got["y_pred"]).all()
    assert (got["y_pred"] == got["y_true"]).mean() > 0.5


def test_shap_sums_equal_those_of_single_rows(rows):
    frame, vocabulary = rows
    fit = logistic.fit_logistic(frame, 5, NUMERIC, CATEGORICAL, [-1], allowed=[0, 2, 3])[-1]
    assert not fit.coefficients[:, [1, 4]].any()
    train = frame.where("fold >= 0").toPandas()
    at, values = fit.entries(train[NUMERIC].to_numpy(float), train[["place_kind"]].to_numpy())
    dense = np.zeros((len(train), 7))
    np.put_along_axis(dense, at, values, axis=1)
    table = np.vstack([np.zeros(7), fit.coefficients])
    expected = np.abs((dense - dense.mean(axis=0)) * (table[2] - table.mean(axis=0))).sum(axis=0)
    got = {r["feature"]: r["sum_abs_shap"] for r in logistic.shap_sums(frame, fit, vocabulary, NUMERIC, CATEGORICAL, 2).collect()}
    assert [got[f] for f in ("x0", "x1", "kind_a", "kind_b", "kind_c")] == pytest.approx(expected[:5].tolist())


def test_curvature_is_that_of_all_pairs():
    rng = np.random.default_rng(5)
    at = np.column_stack([np.tile([0, 1, 8], (50, 1)), rng.integers(2, 5, 50), rng.integers(5, 8, 50)])
    values, bend, rows = rng.normal(size=at.shape), rng.random(50), np.zeros((50, 10))
    np.put_along_axis(rows, at, values, axis=1)
    found = logistic._curvature(at, values, bend, 3, 10)
    assert np.allclose(found + found.T - np.diag(found.diagonal()), rows.T @ (rows * bend[:, None]))
