"""The Spark tree trainer against a brute-force CART written with NumPy."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tributary import presets
from tributary.operators import features
from tributary.operators.tree_training import TREE, fit_trees, node_table
from tributary.plans.sample_jobs import CLEANED_SAMPLES_SQL


def brute_cart(x: np.ndarray, y: np.ndarray, names: list[str], weights: dict[int, float],
               max_depth: int = 6, min_leaf: int = 5) -> dict[str, tuple]:
    """Exhaustive CART: every feature, every midpoint, weighted Gini decrease."""
    out = {}

    def wcounts(idx):
        return np.array([weights.get(c, 0.0) * np.sum(y[idx] == c) for c in range(3)])

    def sq_over(w):
        t = w.sum()
        return (w * w).sum() / t if t > 0 else 0.0

    def grow(idx, depth, path):
        counts = [int(np.sum(y[idx] == c)) for c in range(3)]
        w = wcounts(idx)
        proba = tuple(w / w.sum()) if w.sum() > 0 else (0.0, 0.0, 0.0)
        best = None
        if sum(1 for c in counts if c) > 1 and depth < max_depth and len(idx) >= 2 * min_leaf:
            for j in range(x.shape[1]):
                col = x[idx, j]
                vals = np.unique(col)
                for a, b in zip(vals[:-1], vals[1:]):
                    t = (a + b) / 2.0
                    if t == b:
                        t = a
                    left, right = idx[col <= t], idx[col > t]
                    if len(left) < min_leaf or len(right) < min_leaf:
                        continue
                    gain = sq_over(wcounts(left)) + sq_over(wcounts(right)) - sq_over(w)
                    key = (round(gain, 12), -j, -t)
                    if best is None or key > best[0]:
                        best = (key, j, t, left, right)
        if best is None:
            out[path] = (depth, None, None, len(idx), float(w.sum()), *proba)
            return
        _, j, t, left, right = best
        out[path] = (depth, names[j], float(t), len(idx), float(w.sum()), *proba)
        grow(left, depth + 1, path + "L")
        grow(right, depth + 1, path + "R")

    grow(np.arange(len(y)), 0, "")
    return out


def _assert_same_tree(got: dict, want: dict):
    assert set(got) == set(want), (sorted(got), sorted(want))
    for p in want:
        g, w = got[p], want[p]
        assert g[0] == w[0] and g[1] == w[1], (p, g, w)
        assert (g[2] is None) == (w[2] is None) and (g[2] is None or abs(g[2] - w[2]) < 1e-12), (p, g, w)
        assert g[3] == w[3], (p, g, w)
        assert np.allclose(g[4:], w[4:], rtol=1e-9, atol=1e-12), (p, g, w)


def test_unweighted_textbook_split(spark):
    # x = 0: ten rows of class 0; x = 1: six of class 0 and four of class 1.
    rows = [(i, 0.0, None, 0) for i in range(10)] + [(10 + i, 1.0, None, 0) for i in range(6)] \
        + [(16 + i, 1.0, None, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "sample_id bigint, x double, c string, water_quality int").withColumn(TREE, F.lit(0))
    vocab = spark.createDataFrame([(0, "x", "x", None)], features.VOCAB_SCHEMA)
    grown = fit_trees(df, ["x"], ["c"], vocab, balanced=False)[0]
    table = {r[0]: r[1:] for r in node_table(grown)}
    assert table[""][1] == "x" and table[""][2] == 0.5
    assert table["L"][5:] == (1.0, 0.0, 0.0)
    assert np.allclose(table["R"][5:], (0.6, 0.4, 0.0))


@pytest.mark.parametrize("per_stretch", [1000, 150, 1])
def test_made_up_rows_match_brute_force(spark, per_stretch):
    rng = np.random.default_rng(7)
    n = 400
    x0 = rng.integers(0, 30, n).astype(float)
    x1 = np.round(rng.normal(5, 2, n), 1)
    cat = rng.choice(["a", "b", "B", " c"], n)
    y = np.where(x0 + 3 * (cat == "b") > 20, 2, np.where(x1 > 5.5, 1, 0))
    flip = rng.random(n) < 0.15
    y = np.where(flip, rng.integers(0, 3, n), y)
    rows = [(i, float(x0[i]), float(x1[i]), str(cat[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "sample_id bigint, x0 double, x1 double, cat string, water_quality int")
    vocab = features.fit_vocabulary(df, numeric=["x0", "x1"], categorical=["cat"])
    grown = fit_trees(df.withColumn(TREE, F.lit(0)), ["x0", "x1"], ["cat"], vocab, per_stretch=per_stretch)[0]
    cats = sorted(set(cat))
    names = ["x0", "x1"] + [f"cat_{c}" for c in cats]
    x = np.column_stack([x0, x1] + [(cat == c).astype(float) for c in cats])
    counts = {c: int(np.sum(y == c)) for c in np.unique(y)}
    weights = {int(c): n / (len(counts) * m) for c, m in counts.items()}
    want = brute_cart(x, y, names, weights)
    got = {r[0]: r[1:] for r in node_table(grown)}
    _assert_same_tree(got, want)


def test_sample_tree_matches_brute_force(spark, sf_small):
    cleaned = duck(CLEANED_SAMPLES_SQL, sf_small)
    y = cleaned["water_quality"].to_numpy().astype(int)
    cols, names = [], []
    for f in presets.NUMERIC_FEATURES:
        v = cleaned[f].to_numpy(dtype=float)
        med = np.median(v[~np.isnan(v)])
        cols.append(np.where(np.isnan(v), med, v))
        names.append(f)
    for c in presets.CATEGORICAL_FEATURES:
        vals = cleaned[c]
        for v in sorted(set(vals.dropna())):
            cols.append((vals == v).to_numpy().astype(float))
            names.append(f"{c}_{v}")
    x = np.column_stack(cols)
    n = len(y)
    counts = {int(c): int(np.sum(y == c)) for c in np.unique(y)}
    weights = {c: n / (len(counts) * m) for c, m in counts.items()}
    want = brute_cart(x, y, names, weights)

    from tributary.plans.model_jobs import fit_tree
    got = {r["path"]: (r["depth"], r["feature"], r["threshold"], r["n_rows"], r["cover"],
                       r["proba_0"], r["proba_1"], r["proba_2"]) for r in fit_tree(spark, sf_small).collect()}
    _assert_same_tree(got, want)


@pytest.mark.parametrize("depth", [1, 3])
def test_depth_limit(spark, sf_small, depth):
    from tributary.plans.sample_jobs import cleaned_current

    cleaned = cleaned_current(spark, sf_small)
    vocab = features.fit_vocabulary(cleaned)
    grown = fit_trees(cleaned.withColumn(TREE, F.lit(0)), presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES,
                      vocab, max_depth=depth)[0]
    assert max(n.depth for n in grown.nodes.values()) <= depth
    leaves = [n for n in grown.nodes.values() if n.feature is None]
    assert sum(n.n_rows for n in leaves) == grown.nodes[""].n_rows
    assert all(n.n_rows >= presets.MIN_SAMPLES_LEAF for n in leaves)


def test_joint_fold_training_equals_separate_fits(spark, sf_small, scratch):
    from tributary.operators.tree_training import node_table as table
    from tributary.plans.model_jobs import ModellingStudy

    st = ModellingStudy(spark, sf_small, scratch)
    joint = st.full_models
    for fold in (0, 3):
        rows = st.folds.where(F.col("fold") != fold).drop("fold").withColumn(TREE, F.lit(7))
        alone = fit_trees(rows, presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES, st.vocabulary)[7]
        from tributary.operators.tree_training import to_model

        a = to_model(alone)
        b = joint[st.fold_key("full", fold)]
        assert {n.path: (n.feature, n.threshold, n.n_rows, n.values) for n in a.nodes.values()} == \
               {n.path: (n.feature, n.threshold, n.n_rows, n.values) for n in b.nodes.values()}


def test_rows_of_several_trees_are_read_once_for_all(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(x), None if i % 7 == 0 else str(rng.choice(["a", "b"])), int(x + rng.normal() > 1), [1, 2] if i % 3 else [2])
            for i, x in enumerate(rng.normal(size=300))]  # hardly a value twice
    df = spark.createDataFrame(rows, f"sample_id bigint, x double, c string, water_quality int, {TREE} array<int>")
    vocab = spark.createDataFrame([(0, "x", "x", None), (1, "c_a", "c", "a"), (2, "c_b", "c", "b")], features.VOCAB_SCHEMA)
    together = fit_trees(df, ["x"], ["c"], vocab, max_depth=3)
    own = df.where(F.array_contains(TREE, 1)).withColumn(TREE, F.lit(1))
    assert node_table(fit_trees(own, ["x"], ["c"], vocab, max_depth=3)[1]) == node_table(together[1])
    assert len(together[1].nodes) > 5 and together[2].nodes[""].n_rows == len(rows)


def test_training_rows_are_read_twice_however_deep_the_tree(spark, tmp_path):
    reads = str(tmp_path)

    def noted(batches):
        tempfile.mkstemp(dir=reads)
        yield from batches

    rng = np.random.default_rng(5)
    rows = [(i, float(x), "a", int(rng.integers(0, 3)), 0) for i, x in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(rows, f"sample_id bigint, x double, c string, water_quality int, {TREE} int").coalesce(1)
    vocab = spark.createDataFrame([(0, "x", "x", None), (1, "c_a", "c", "a")], features.VOCAB_SCHEMA)
    tree = fit_trees(df.mapInPandas(noted, df.schema), ["x"], ["c"], vocab, max_depth=4)[0]
    assert max(n.depth for n in tree.nodes.values()) == 4
    assert len(list(tmp_path.iterdir())) == 2


def test_final_tree_alone_equals_that_of_the_cross_validation(spark, sf_small, scratch):
    from tributary.plans.model_jobs import ModellingStudy

    st = ModellingStudy(spark, sf_small, scratch)
    alone = st.full_tree
    assert "full_models" not in vars(st)  # the folds' trees were not grown for it
    assert alone.nodes == st.full_models[st.FINAL["full"]].nodes
