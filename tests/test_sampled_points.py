"""Thinned scatter points: at most k per class, lowest seeded hashes, any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.operators.explore import sampled_points


def test_top_k_per_class_is_exact(spark):
    rows = [(i, float(i % 17), float(i % 23), 0 if i % 10 else 1) for i in range(20000)]
    df = spark.createDataFrame(rows, "sample_id bigint, do_min double, temp_max double, water_quality int")
    got = sampled_points(df, per_class=500).toPandas()
    assert got.groupby("water_quality").size().to_dict() == {0: 500, 1: 500}
    want = (df.withColumn("h", F.xxhash64(F.lit(42), F.col("sample_id"))).toPandas()
            .sort_values(["water_quality", "h", "sample_id"]).groupby("water_quality").head(500))
    assert set(got.sample_id) == set(want.sample_id)
    again = sampled_points(df.repartition(7), per_class=500).toPandas()
    assert set(again.sample_id) == set(got.sample_id)
    small = sampled_points(df.where("water_quality = 1").limit(100), per_class=500)
    assert small.count() == 100
