"""Streaming jobs against batch answers, including a stop and resume."""

from __future__ import annotations

import os

import pytest

from tests.compare import duck
from tributary.plans.sample_jobs import SAMPLE_LABELS_SQL
from tributary.plans.sqlparts import label_sql
from tributary.streaming import jobs


def _pieces(spark, sf_small, pieces):
    """The sample rows in load order, cut into ``pieces`` chunks."""
    rows = spark.read.parquet(os.path.join(sf_small, "water_samples.parquet"))
    ordered = rows.orderBy("loaded_at", "batch_id", "sample_id").collect()
    size = -(-len(ordered) // pieces)
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    return rows.schema, chunks


def _write(spark, schema, chunk, landing):
    """Lands one chunk as one new file."""
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    return _pieces(spark, sf_small, 4)


def test_labelled_versions_resume(spark, sf_small, landed, scratch):
    schema, chunks = landed
    landing = f"{scratch}/landing"
    out = f"{scratch}/labelled"
    # The oldest versions land last, and some versions land twice.
    for c in chunks[2:]:
        _write(spark, schema, c, landing)
    jobs.label_samples_stream(spark, landing, out, max_files_per_trigger=1)
    for c in [chunks[1], chunks[3], chunks[0]]:
        _write(spark, schema, c, landing)
    got = jobs.label_samples_stream(spark, landing, out, max_files_per_trigger=1).toPandas()
    want = duck(f"SELECT DISTINCT sample_id, batch_id, loaded_at, {label_sql()} AS water_quality FROM water_samples",
                sf_small)
    assert len(got) == len(want)
    merged = got.merge(want, on=["sample_id", "batch_id"], suffixes=("", "_w"))
    assert len(merged) == len(want)
    assert (merged.water_quality == merged.water_quality_w).all()


def test_upsert_matches_current_labels(spark, sf_small, landed, scratch):
    schema, chunks = landed
    landing = f"{scratch}/landing"
    table = f"{scratch}/current"
    # The newest half first, then the older half: late old versions must not win.
    for c in chunks[2:] + chunks[:2]:
        _write(spark, schema, c, landing)
    got = jobs.stream_upsert_current_samples(spark, landing, table, max_files_per_trigger=1).toPandas()
    again = jobs.stream_upsert_current_samples(spark, landing, table, max_files_per_trigger=1).toPandas()
    want = duck(SAMPLE_LABELS_SQL, sf_small)
    m = got.merge(want, on="sample_id", suffixes=("", "_w"))
    assert len(got) == len(want) == len(m) == len(again)
    assert (m.water_quality == m.water_quality_w).all()


def test_monthly_counts_match_batch(spark, sf_small, landed, scratch):
    schema, chunks = landed
    landing = f"{scratch}/landing"
    out = f"{scratch}/monthly"
    for c in chunks[1:]:
        _write(spark, schema, c, landing)
    jobs.stream_monthly_class_counts(spark, landing, out, max_files_per_trigger=2)
    _write(spark, schema, chunks[0], landing)
    first = jobs.stream_monthly_class_counts(spark, landing, out, max_files_per_trigger=1)
    got = jobs.stream_monthly_class_counts(spark, landing, out).toPandas()  # no new files
    assert len(got) == first.count()
    want = duck(
        "WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at, batch_id) rn "
        "FROM water_samples) WHERE rn = 1), "
        f"c AS (SELECT date_trunc('month', sampled_at)::DATE AS month, water_body_type, {label_sql()} AS water_quality "
        "FROM f WHERE loaded_at <= sampled_at + INTERVAL 30 DAYS) "
        "SELECT month, water_body_type, water_quality, count(*) AS n_rows FROM c GROUP BY ALL", sf_small)
    key = ["month", "water_body_type", "water_quality"]
    g = got.assign(month=got.month.astype(str)).sort_values(key, na_position="first").reset_index(drop=True)
    w = want.assign(month=want.month.astype(str)).sort_values(key, na_position="first").reset_index(drop=True)
    assert len(g) == len(w)
    assert g.equals(w[g.columns].astype(g.dtypes.to_dict())) or (g.values == w[g.columns].values).all()


def test_months_become_final(spark):
    # Made-up versions: January is closed by a version loaded on 4 March, February is open.
    versions = spark.sql("""
        SELECT id AS sample_id, 1L AS batch_id, loaded AS loaded_at, sampled AS sampled_at, 'RIVER' AS water_body_type,
               0 AS water_quality
        FROM VALUES (1L, TIMESTAMP_NTZ'2022-01-05 00:00:00', TIMESTAMP_NTZ'2022-01-04 00:00:00'),
                    (2L, TIMESTAMP_NTZ'2022-03-04 00:00:00', TIMESTAMP_NTZ'2022-01-31 00:00:00'),
                    (3L, TIMESTAMP_NTZ'2022-03-01 00:00:00', TIMESTAMP_NTZ'2022-02-20 00:00:00') AS t(id, loaded, sampled)""")
    got = {(str(r.month), r.n_rows, r.is_final) for r in jobs.monthly_counts(versions).collect()}
    assert got == {("2022-01-01", 1, True), ("2022-02-01", 1, False)}
