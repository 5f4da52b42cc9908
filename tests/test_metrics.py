"""Metrics from fixed confusion matrices and hand-checked edge cases."""

from __future__ import annotations

import pytest

from tributary.operators import metrics

FULL = [[12, 5, 0], [2, 18, 0], [0, 0, 2]]
REDUCED = [[13, 4, 0], [2, 18, 0], [0, 0, 2]]


def _rows(spark, matrix, run_id):
    rows = []
    i = 0
    for t, line in enumerate(matrix):
        for p, n in enumerate(line):
            for _ in range(n):
                proba = [0.1, 0.1, 0.1]
                proba[p] = 0.8
                rows.append((run_id, i, t, p, *proba, 0.8))
                i += 1
    return rows


@pytest.fixture()
def scored(spark):
    rows = _rows(spark, FULL, 1) + _rows(spark, REDUCED, 2)
    return spark.createDataFrame(
        rows, "run_id bigint, sample_id bigint, y_true int, y_pred int, proba_0 double, proba_1 double, "
              "proba_2 double, y_pred_confidence double")


def test_weighted_metrics_of_the_study_matrices(scored):
    got = {r.run_id: r for r in metrics.all_metrics(scored, ["run_id"]).collect()}
    assert got[1].f1_weighted == pytest.approx(0.818089, abs=1e-6)
    assert got[1].balanced_accuracy == pytest.approx(0.868627, abs=1e-6)
    assert got[1].precision_weighted == pytest.approx(0.826246, abs=1e-6)
    assert got[1].recall_weighted == pytest.approx(0.820513, abs=1e-6)
    assert got[2].f1_weighted == pytest.approx(0.845009, abs=1e-6)
    assert got[2].balanced_accuracy == pytest.approx(0.888235, abs=1e-6)
    assert got[2].precision_weighted == pytest.approx(0.848640, abs=1e-6)
    assert got[2].recall_weighted == pytest.approx(0.846154, abs=1e-6)


def test_report_and_confusion(scored):
    rep = {(r.run_id, r.label): r for r in metrics.classification_report(scored, ["run_id"]).collect()}
    assert [rep[(1, c)].support for c in "012"] == [17, 20, 2]
    assert rep[(1, "0")].precision == pytest.approx(0.857143, abs=1e-6)
    assert rep[(1, "1")].recall == pytest.approx(0.9)
    assert rep[(2, "0")].f1 == pytest.approx(0.8125)
    assert rep[(1, "accuracy")].precision is None and rep[(1, "accuracy")].support == 39
    cm = {(r.run_id, r.y_true, r.y_pred): r.n_rows for r in metrics.confusion_matrix(scored, ["run_id"]).collect()}
    assert len(cm) == 18
    assert [[cm[(1, t, p)] for p in range(3)] for t in range(3)] == FULL


def test_calibration_bins_are_right_closed(spark):
    conf = [0.0, 0.1, 0.5, 0.7, 0.70001, 1.0]
    df = spark.createDataFrame([(1, i, 0, 0, c, 0.0, 0.0, c) for i, c in enumerate(conf)],
                               "run_id bigint, sample_id bigint, y_true int, y_pred int, proba_0 double, "
                               "proba_1 double, proba_2 double, y_pred_confidence double")
    from tributary.functions.binning import calibration_edges, edges_below
    from pyspark.sql import functions as F

    bins = [r.b for r in df.select(edges_below(F.col("y_pred_confidence"), calibration_edges()).alias("b")).collect()]
    assert bins == [0, 0, 4, 6, 7, 9]


def test_histogram_of_constant_confidence(spark):
    df = spark.createDataFrame([(1, i, 0, 0, 0.5, 0.5, 0.0, 0.5) for i in range(4)],
                               "run_id bigint, sample_id bigint, y_true int, y_pred int, proba_0 double, "
                               "proba_1 double, proba_2 double, y_pred_confidence double")
    h = metrics.confidence_histogram(df, ["run_id"]).orderBy("bin").collect()
    assert len(h) == 20 and sum(r.n_rows for r in h) == 4
    assert h[0].bin_start == 0.0 and h[-1].bin_end == pytest.approx(1.0)
    assert h[10].n_rows == 4


def test_log_loss_clips_zero_probability(spark):
    df = spark.createDataFrame([(1, 0, 2, 0, 1.0, 0.0, 0.0, 1.0), (1, 1, 0, 0, 1.0, 0.0, None, 1.0)],
                               "run_id bigint, sample_id bigint, y_true int, y_pred int, proba_0 double, "
                               "proba_1 double, proba_2 double, y_pred_confidence double")
    got = metrics.log_loss(df, ["run_id"]).first().log_loss
    eps = 2.220446049250313e-16
    import math

    assert got == pytest.approx((-math.log(eps) - math.log(1 - eps)) / 2)
