"""The distributed global rank against a sort in pandas."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tributary.operators.ranking import global_rank


def test_global_rank_matches_a_full_sort(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(rng.integers(0, 50)), f"k{rng.integers(0, 1000):04d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, n int, key string").repartition(13)
    got = global_rank(df, [F.col("n").desc(), F.col("key").asc(), F.col("id").asc()]).toPandas()
    want = df.toPandas().sort_values(["n", "key", "id"], ascending=[False, True, True]).reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    merged = got.merge(want, on="id", suffixes=("", "_w"))
    assert len(merged) == 5000
    assert (merged["rank"] == merged["rank_w"]).all()


def test_global_rank_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id bigint")
    assert global_rank(df, [F.col("id")]).count() == 0
