"""Write semantics: merges keep the newest version, reruns replace, missing input stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tributary.plans import run_jobs, sample_jobs
from tributary.sources import sinks
from tributary.sources.buckets import BucketedTable
from tributary.sources.tables import merge_versions


def test_merge_in_any_order_and_again(spark, sf_small, scratch):
    rows = spark.read.parquet(os.path.join(sf_small, "water_samples.parquet"))
    parts = [rows.where(F.pmod(F.col("batch_id"), F.lit(3)) == i) for i in range(3)]
    table = BucketedTable(spark, f"{scratch}/current", ["sample_id"], n_buckets=4)
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        merge_versions(table, part)
    expected = duck(sample_jobs.CURRENT_SAMPLES_SQL, sf_small)
    assert_same_rows(table.read().select(*expected.columns), expected, ["sample_id"])


def test_uncommitted_snapshot_is_ignored(spark, scratch):
    table = f"{scratch}/t"
    df = spark.createDataFrame([(1, 1, 5)], "sample_id bigint, batch_id bigint, v int")
    sinks.write_snapshot(spark, table, df)
    # A folder without a commit marker, as left by a writer that died.
    os.makedirs(f"{table}/snapshot=7")
    assert sinks.latest_snapshot(spark, table).endswith("snapshot=0")
    nxt = sinks.write_snapshot(spark, table, df)
    assert nxt.endswith("snapshot=8")
    assert sinks.read_snapshot(spark, table).count() == 1


def test_export_rewrite_replaces_rows(spark, sf_small, scratch):
    out = f"{scratch}/export"
    first = run_jobs.export_run_predictions(spark, sf_small, out).count()
    again = run_jobs.export_run_predictions(spark, sf_small, out).count()
    assert first == again > 0
    assert run_jobs.exported_predictions(spark, out).count() == first
    folders = sorted(os.listdir(sinks.latest_snapshot(spark, out)))
    assert any(f.startswith("model_name=") for f in folders)


def test_export_of_one_run_leaves_the_others(spark, scratch):
    row = "run_id long, model_name string, variant string, fold int, sample_id long, proba_0 double, proba_1 double, " \
          "proba_2 double, y_true int, y_pred int, y_pred_confidence double"
    first = [(run, "tree", "007", None, s, 0.5, 0.5, None, 0, 0, 0.5) for run in (1, 2) for s in (1, 2)]
    spark.createDataFrame(first, row).write.parquet(f"{scratch}/a/predictions.parquet")
    spark.createDataFrame([(2, "tree", "007", None, 9, 0.1, 0.9, None, 1, 1, 0.9)], row).write.parquet(f"{scratch}/b/predictions.parquet")
    written = run_jobs.export_run_predictions(spark, f"{scratch}/a", f"{scratch}/out")
    run_jobs.export_run_predictions(spark, f"{scratch}/b", f"{scratch}/out")
    got = run_jobs.exported_predictions(spark, f"{scratch}/out").collect()
    assert sorted((r.run_id, r.variant, r.sample_id) for r in got) == [(1, "007", 1), (1, "007", 2), (2, "007", 9)]
    assert written.count() == 4  # still readable after the later export


def test_missing_input_stops(spark, scratch):
    with pytest.raises(FileNotFoundError):
        sample_jobs.clean_and_label_samples(spark, f"{scratch}/nowhere")
    with pytest.raises(FileNotFoundError):
        sample_jobs.scan_sample_exports(spark, f"{scratch}/nowhere")


def test_cleaned_table_is_replaced(spark, sf_small, scratch):
    out = f"{scratch}/cleaned"
    a = sample_jobs.clean_and_label_samples(spark, sf_small, out).count()
    b = sample_jobs.clean_and_label_samples(spark, sf_small, out).count()
    assert a == b


def test_cleaned_csv_round_trip(spark, sf_small, scratch):
    parquet = sample_jobs.clean_and_label_samples(spark, sf_small, f"{scratch}/p").toPandas()
    csv = sample_jobs.clean_and_label_samples(spark, sf_small, f"{scratch}/c", fmt="csv").toPandas()
    a = parquet.sort_values("sample_id").reset_index(drop=True)
    b = csv.sort_values("sample_id").reset_index(drop=True)
    assert list(a.columns) == list(b.columns) and len(a) == len(b)
    for c in a.columns:
        assert ((a[c] == b[c]) | (a[c].isna() & b[c].isna())).all(), c


def test_cleaned_csv_keeps_odd_text(spark, scratch):
    from tributary.sources.tables import CLEANED_SCHEMA, read_cleaned

    texts = ["", None, " padded ", "two\nlines", "a\r\nb", 'say "hi", twice', "back\\slash", '\\"', "NULL"]
    rows = [(i, t, t, None, 1.5, None, 7.0, 0.15, 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, CLEANED_SCHEMA)
    sinks.write_snapshot(spark, f"{scratch}/odd", table, fmt="csv")
    got = read_cleaned(spark, f"{scratch}/odd", "csv")
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_default_tables_persist(spark, sf_small):
    first = sample_jobs.upsert_current_samples(spark, sf_small)
    again = sample_jobs.upsert_current_samples(spark, sf_small)
    tables = {file.split("/merge=")[0] for df in (first, again) for file in df.inputFiles()}
    assert len(tables) == 1
    assert first.count() == again.count() == first.select("sample_id").distinct().count()
