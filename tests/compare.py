"""Comparing a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("water_samples", "upload_lines", "predictions", "tree_nodes", "model_features", "quality_rules")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if len(got) == 0:
        return
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    dup = g.duplicated(subset=key).sum()
    assert dup == 0, f"{dup} duplicate keys"
    bad = []
    for col in g.columns:
        for i, (x, y) in enumerate(zip(g[col].tolist(), e[col].tolist())):
            if not _same(x, y, rel, abs_tol):
                bad.append((col, i, [g.loc[i, k] for k in key], x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (column, row, key, got, expected): {bad}"
