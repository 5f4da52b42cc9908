"""Sketch quantiles stay within their stated rank error of the exact ranks."""

from __future__ import annotations

import numpy as np

from tests.compare import duck
from tributary.plans import exploration_jobs, feature_jobs
from tributary.plans.sample_jobs import CLEANED_SAMPLES_SQL


def _rank_ok(values: np.ndarray, q: float, p: float, slack: float) -> bool:
    """Some rank r (1-based) of value q satisfies |r - p n| <= slack n + 1."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, q, side="left") + 1
    hi = np.searchsorted(v, q, side="right")
    if lo > hi:
        return False
    target = p * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= slack * n + 1


def test_approx_box_stats_rank_error(spark, sf_mid):
    cleaned = duck(CLEANED_SAMPLES_SQL, sf_mid)
    for r in exploration_jobs.approx_box_stats(spark, sf_mid).collect():
        vals = cleaned.loc[cleaned.water_quality == r.water_quality, "temp_max"].dropna().to_numpy()
        assert r.n_values == len(vals)
        assert r.q1 <= r.median <= r.q3
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert _rank_ok(vals, q, p, 0.01)


def test_approx_medians_rank_error(spark, sf_mid):
    cleaned = duck(CLEANED_SAMPLES_SQL, sf_mid)
    for r in feature_jobs.approx_feature_medians(spark, sf_mid).collect():
        vals = cleaned[r.feature].dropna().to_numpy()
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.median, 0.5, 0.005)
