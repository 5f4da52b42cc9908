"""One study of the smallest tables: its jobs agree with each other and with plain recounts."""

from __future__ import annotations

import numpy as np
import pytest

from tributary import presets
from tributary.plans import comparison_jobs, model_jobs
from tributary.plans.comparison_jobs import METRICS, LogisticCandidate, TreeCandidate


@pytest.fixture(scope="module")
def graded(spark, sf_small, tmp_path_factory):
    """The comparison of both models, and the study it made, so that other jobs can be held against it."""
    studies = []

    class Tree(TreeCandidate):
        def __init__(self, study):
            studies.append(study)
            super().__init__(study)

    rows = comparison_jobs.evaluate_models(spark, sf_small, str(tmp_path_factory.mktemp("study")),
                                           {"decision_tree": Tree, "logistic_regression": LogisticCandidate}).collect()
    return {(r["model_name"], r["metric"]): r for r in rows}, studies[0]


def test_models_share_test_rows_and_have_all_metrics(graded):
    rows, study = graded
    assert set(rows) == {(m, k) for m in ("decision_tree", "logistic_regression") for k in METRICS}
    read = lambda name: study.spark.read.parquet(f"{study.out}/predictions/model_name={name}/variant=full").toPandas()
    tree, line = read("decision_tree"), read("logistic_regression")
    assert set(tree["sample_id"]) == set(line["sample_id"]) == {r[0] for r in study.test.select("sample_id").collect()}
    for name, scored in (("decision_tree", tree), ("logistic_regression", line)):
        shares = scored[["proba_0", "proba_1", "proba_2"]].to_numpy()
        assert np.allclose(shares.sum(axis=1), 1)
        assert rows[name, "recall_weighted"]["test_value"] == pytest.approx((scored["y_true"] == scored["y_pred"]).mean())
        seen = np.clip(shares[np.arange(len(scored)), scored["y_true"]], presets.LOG_LOSS_EPS, 1 - presets.LOG_LOSS_EPS)
        assert rows[name, "log_loss"]["test_value"] == pytest.approx(-np.log(seen).mean())


def test_other_jobs_give_the_trees_values(spark, sf_small, graded):
    rows, study = graded
    folds = model_jobs.ModellingStudy.cv_report(study).where("variant = 'full'").toPandas()
    for metric in METRICS:
        values = folds[folds["metric"] == metric]["value"]
        assert len(values) == presets.N_FOLDS
        found = rows["decision_tree", metric]
        assert (found["cv_mean"], found["cv_std"]) == pytest.approx((values.mean(), values.std(ddof=0)))
    importance = model_jobs.explain_and_prune_features(spark, sf_small, study=study).toPandas().sort_values("rank")
    assert importance["mean_abs_shap"].is_monotonic_decreasing and importance["kept"].sum() >= min(25, len(importance))
    reduced = model_jobs.retrain_reduced_tree(spark, sf_small, study=study, with_cv=False)
    assert reduced.count() == study.test.count()
    kept = set(importance[importance["kept"]]["feature"])
    assert {n.feature for n in study.reduced_tree.nodes.values() if n.feature} <= kept


def test_exploration_counts_its_tables(spark, sf_small, graded, tmp_path):
    _, study = graded
    found = model_jobs.explore_cleaned(spark, f"{study.out}/cleaned", str(tmp_path)).collect()
    assert {r["table"] for r in found} == set(model_jobs.EXPLORATION_TABLES)
    assert all(spark.read.parquet(r["path"]).count() == r["n_rows"] > 0 for r in found)
    counts = spark.read.parquet(f"{tmp_path}/class_distribution").toPandas()
    assert counts["n_rows"].sum() == study.cleaned.count()
