"""Scoring and Tree SHAP of saved trees against plain Python evaluation."""

from __future__ import annotations

import itertools
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tributary.functions.binning import equal_width_bin
from tributary.operators import shap
from tributary.operators.trees import NUMERIC_PREFIX, FeatureSpec, TreeModel, TreeNode
from tributary.plans import saved_tree_jobs
from tributary.session import shared_dir


def _fixture_tree() -> TreeModel:
    nodes = {
        0: TreeNode(0, 0, "x0", 6.0, 1, 2, 100, 100.0, (0.0, 0.0, 0.16)),
        1: TreeNode(1, 1, None, None, None, None, 60, 60.0, (0.0, 0.0, 0.0)),
        2: TreeNode(2, 1, "x1", 20.0, 3, 4, 40, 40.0, (0.0, 0.0, 0.4)),
        3: TreeNode(3, 2, None, None, None, None, 10, 10.0, (0.0, 0.0, 1.0)),
        4: TreeNode(4, 2, None, None, None, None, 30, 30.0, (0.0, 0.0, 0.2)),
    }
    return TreeModel(1, nodes, {"x0": FeatureSpec(0, "x0", "x0"), "x1": FeatureSpec(1, "x1", "x1")})


def test_shap_of_a_hand_built_tree(spark):
    rows = spark.createDataFrame([(1, 7.0, 15.0), (2, 7.0, 25.0), (3, 3.0, 15.0), (4, 6.0, 25.0)],
                                 "sample_id bigint, x0 double, x1 double")
    got = {(r.sample_id, r.feature): r.shap for r in shap.tree_shap(rows, [_fixture_tree()], 2, F.col).collect()}
    want = {(1, "x0"): 0.42, (1, "x1"): 0.42, (2, "x0"): 0.18, (2, "x1"): -0.14,
            (3, "x0"): -0.28, (3, "x1"): 0.12, (4, "x0"): -0.12, (4, "x1"): -0.04}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def _route(tree: TreeModel, x: dict) -> TreeNode:
    node = tree.root
    while not node.is_leaf:
        v = x[node.feature]
        goes_left = v is not None and node.threshold is not None and v <= node.threshold
        node = tree.nodes[node.left] if goes_left else tree.nodes[node.right]
    return node


def _expected(tree: TreeModel, x: dict, known: set, node_id: int = 0, cls: int = 2) -> float:
    """Path-dependent expectation: unknown features follow both branches by cover."""
    node = tree.nodes[node_id]
    if node.is_leaf:
        return node.values[cls]
    if node.feature in known:
        v = x[node.feature]
        nxt = node.left if (v is not None and node.threshold is not None and v <= node.threshold) else node.right
        return _expected(tree, x, known, nxt, cls)
    lc, rc = tree.nodes[node.left].cover, tree.nodes[node.right].cover
    return (lc * _expected(tree, x, known, node.left, cls) + rc * _expected(tree, x, known, node.right, cls)) / node.cover


def _brute_shap(tree: TreeModel, x: dict) -> dict:
    feats = tree.used_features()
    reported = set(tree.reported_features())
    d = len(feats)
    out = {}
    for i, f in enumerate(feats):
        others = [g for g in feats if g != f]
        total = 0.0
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                total += w * (_expected(tree, x, set(s) | {f}) - _expected(tree, x, set(s)))
        if f in reported:
            out[f] = total
    return out


def _feature_values(tree: TreeModel, raw: dict) -> dict:
    """Model feature values of one parsed sample row (plain Python)."""
    x = {}
    for name, spec in tree.features.items():
        if spec.source_column is None:
            x[name] = None
        elif spec.category is not None:
            x[name] = 1.0 if raw.get(spec.source_column) == spec.category else 0.0
        else:
            v = raw.get(NUMERIC_PREFIX + spec.source_column)
            x[name] = spec.impute_value if v is None else v
    return x


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def saved(spark, request):
    folder = request.getfixturevalue(request.param)
    trees = saved_tree_jobs.saved_trees(spark, folder)
    cur = saved_tree_jobs._current_for(spark, folder, trees, False)
    from tributary.operators.trees import feature_frame

    parsed = {r["sample_id"]: r.asDict() for r in feature_frame(cur, trees).collect()}
    return trees, parsed, folder


def test_scores_match_python_routing(spark, saved):
    trees, parsed, sf_small = saved
    by_id = {t.model_id: t for t in trees}
    rows = saved_tree_jobs.score_given_trees(spark, sf_small).collect()
    assert len(rows) == len(parsed) * len(trees)
    for r in rows[:3000]:
        t = by_id[r.model_id]
        leaf = _route(t, _feature_values(t, parsed[r.sample_id]))
        assert r.leaf_id == leaf.node_id
        assert (r.proba_0, r.proba_1, r.proba_2) == leaf.values
        assert r.y_pred_confidence == max(leaf.values)
        assert leaf.values[r.y_pred] == max(leaf.values) and all(leaf.values[c] < max(leaf.values) for c in range(r.y_pred))


def test_shap_adds_up_to_the_prediction(spark, saved):
    trees, parsed, sf_small = saved
    by_id = {t.model_id: t for t in trees}
    totals = {}
    for r in saved_tree_jobs.tree_shap(spark, sf_small).collect():
        totals[(r.model_id, r.sample_id)] = totals.get((r.model_id, r.sample_id), 0.0) + r.shap
    assert len(totals) == len(parsed) * len(trees)
    for (m, s), total in totals.items():
        t = by_id[m]
        if len(t.reported_features()) != len(t.used_features()):
            continue  # unnamed splits carry part of the attribution and are not reported
        leaf = _route(t, _feature_values(t, parsed[s]))
        assert t.root.values[2] + total == pytest.approx(leaf.values[2], abs=1e-9)


def test_shap_matches_enumeration_on_small_trees(spark, saved):
    trees, parsed, sf_small = saved
    small = [t for t in trees if len(t.used_features()) <= 7][:3]
    assert small
    got = {}
    ids = sorted(parsed)[:25]
    rows = saved_tree_jobs._current_for(spark, sf_small, trees, False).where(F.col("sample_id").isin(ids))
    for r in shap.tree_shap(rows, small, 2).collect():
        got[(r.model_id, r.sample_id, r.feature)] = r.shap
    for t in small:
        for s in ids:
            want = _brute_shap(t, _feature_values(t, parsed[s]))
            for f, v in want.items():
                assert got[(t.model_id, s, f)] == pytest.approx(v, abs=1e-9)


def test_importance_is_mean_absolute_shap(spark, sf_small):
    long = saved_tree_jobs.tree_shap(spark, sf_small).toPandas()
    imp = saved_tree_jobs.shap_importance(spark, sf_small).toPandas()
    n = long.groupby("model_id")["sample_id"].nunique()
    means = long.assign(a=long.shap.abs()).groupby(["model_id", "feature"]).a.sum()
    for r in imp.itertuples():
        want = means.get((r.model_id, r.feature), 0.0) / n[r.model_id]
        assert r.mean_abs_shap == pytest.approx(want, abs=1e-12)
    for m, g in imp.groupby("model_id"):
        order = g.sort_values(["mean_abs_shap", "feature_pos"], ascending=[False, True])
        assert list(order["rank"]) == list(range(1, len(g) + 1))


def test_prune_keeps_positive_or_the_top_ranks(spark):
    imp = spark.createDataFrame([(1, "a", 0, 0.3, 1), (1, "b", 1, 0.1, 2), (1, "c", 2, 0.0, 3), (1, "d", 3, 0.0, 4)],
                                "model_id bigint, feature string, feature_pos int, mean_abs_shap double, rank int")
    for floor, n_kept in [(1, 2), (3, 3), (25, 4)]:
        kept = shap.prune(imp, floor=floor).where("kept").count()
        assert kept == n_kept


def test_summary_bins_every_row(spark):
    values = [(i, float(i % 12), None if i % 5 == 0 else float(i % 30)) for i in range(600)]
    rows = spark.createDataFrame(values, "sample_id bigint, x0 double, x1 double").repartition(3)
    trees = [_fixture_tree()]
    sums = shap.tree_shap_sums(rows, trees, 2, F.col, with_values=True)
    importance = shap.shap_importance(sums, spark.createDataFrame([(1, "x0", 0), (1, "x1", 1), (1, "unused", 2)],
                                                                  "model_id bigint, feature string, feature_pos int"))
    got = {(r.feature, r.bin): r for r in shap.shap_summary(rows, trees, sums, importance, 2, F.col, n_bins=4).collect()}
    long = shap.tree_shap(rows, trees, 2, F.col, with_values=True)
    spans = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = long.join(spans, "feature").withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), 4))
    want = binned.groupBy("feature", "bin").agg(F.count("*").alias("n"), F.avg("value").alias("v"), F.avg("shap").alias("s"),
                                                F.min("shap").alias("least"), F.max("shap").alias("most")).collect()
    assert set(got) == {(r.feature, r.bin) for r in want} and len(want) == 8
    for r in want:
        g = got[r.feature, r.bin]
        assert (g.n_rows, g.min_shap, g.max_shap) == (r.n, r.least, r.most)
        assert (g.mean_value, g.mean_shap) == pytest.approx((r.v, r.s))


def test_summary_job_stores_less_than_its_shap_values(spark, sf_small):
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())
    before = stored()
    assert saved_tree_jobs.shap_summary(spark, sf_small).count() > 0
    assert stored() - before < 8 * saved_tree_jobs.tree_shap(spark, sf_small).count()
