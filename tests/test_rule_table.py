"""Classes under every stored rule set against a plain pandas evaluation."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tests.compare import duck
from tributary.plans import sample_jobs
from tributary.plans.sqlparts import current_cte, reading_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rule_sets_match_pandas(spark, request, folder):
    base = request.getfixturevalue(folder)
    rules = pd.read_parquet(os.path.join(base, "quality_rules.parquet"))
    cols = sorted(c for c in rules.column_name.dropna().unique())
    values = duck(f"WITH {current_cte()} SELECT sample_id, "
                  + ", ".join(f"{reading_sql(c)} AS {c}" for c in cols) + " FROM cur", base)
    want = {}
    for rule_set, g in rules.groupby("rule_set"):
        ordered = sorted(g.rule_order.unique())
        for row in values.itertuples(index=False):
            got_code, got_name = None, None
            for order in ordered:
                rule = g[g.rule_order == order]
                ok = True
                for b in rule.itertuples(index=False):
                    if b.column_name is None:
                        continue
                    v = getattr(row, b.column_name)
                    if v is None or (isinstance(v, float) and math.isnan(v)):
                        ok = False
                        break
                    lo, hi = b.min_value, b.max_value
                    if lo is not None and not math.isnan(lo) and v < lo:
                        ok = False
                    if hi is not None and not math.isnan(hi) and v > hi:
                        ok = False
                if ok:
                    got_code, got_name = int(rule.class_code.iloc[0]), rule.class_name.iloc[0]
                    break
            want[(rule_set, row.sample_id)] = (got_code, got_name)
    got = {(r.rule_set, r.sample_id): (r.class_code, r.class_name)
           for r in sample_jobs.label_by_rule_table(spark, base).collect()}
    assert got == want
