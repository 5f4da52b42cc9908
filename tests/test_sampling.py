"""Stratified split and folds: exact quotas, balance and reproducibility."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.operators import sampling


def test_quotas_of_the_study_counts():
    quota = sampling.train_quotas({0: 84, 1: 102, 2: 8})
    assert quota == {0: 67, 1: 82, 2: 6}


def _labelled(spark, n=3001):
    rows = [(i * 7 + 3, (0 if i % 10 < 6 else 1 if i % 10 < 9 else 2)) for i in range(n)]
    return spark.createDataFrame(rows, "sample_id bigint, water_quality int")


def test_split_is_exact_and_reproducible(spark):
    df = _labelled(spark)
    a = sampling.stratified_split(df).toPandas().set_index("sample_id")
    b = sampling.stratified_split(df.repartition(5).orderBy(F.rand(3))).toPandas().set_index("sample_id")
    assert (a.sort_index()["split"] == b.sort_index()["split"]).all()
    counts = df.groupBy("water_quality").count().toPandas().set_index("water_quality")["count"].to_dict()
    quota = sampling.train_quotas(counts)
    got = a[a.split == "train"].groupby("water_quality").size().to_dict()
    assert got == quota
    assert (a.split == "test").sum() == -(-len(a) * 2 // 10)


def test_folds_are_balanced(spark):
    df = _labelled(spark)
    folds = sampling.stratified_folds(df).toPandas()
    assert set(folds.fold) == {0, 1, 2, 3, 4}
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    for _, g in folds.groupby("water_quality"):
        s = g.groupby("fold").size().reindex(range(5), fill_value=0)
        assert s.max() - s.min() <= 1
    again = sampling.stratified_folds(df.repartition(3)).toPandas()
    assert folds.sort_values("sample_id").fold.tolist() == again.sort_values("sample_id").fold.tolist()


def test_split_takes_the_first_places_of_each_class_without_a_shuffle(spark):
    df = spark.range(3000).select(F.col("id").alias("sample_id"), (F.col("id") % 7 % 3).cast("int").alias("water_quality"))
    split = sampling.stratified_split(df)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    for rows in (df, df.withColumn("sample_id", F.col("sample_id") % 3)):  # the second has copies on both sides
        ranked = sampling.rank_in_class(rows, 42, "split").toPandas()
        quota = sampling.train_quotas(ranked.groupby("water_quality").size().to_dict())
        want = ranked[ranked["class_rank"] <= ranked["water_quality"].map(quota)]
        got = sampling.stratified_split(rows).where("split = 'train'").toPandas()
        columns = ["water_quality", "sample_id"]
        assert sorted(map(tuple, got[columns].to_numpy())) == sorted(map(tuple, want[columns].to_numpy()))
