"""Bucketed tables: what a merge rewrites, leaves and removes."""

from __future__ import annotations

import os

import pytest

from tributary.sources.buckets import BucketedTable

COLUMNS = "key bigint, value string"


def _replace(table, spark, rows, keys=None):
    """Merges ``rows`` in place of all stored rows with one of ``keys``, by default those of the rows."""
    new = spark.createDataFrame(rows, COLUMNS)
    keys = new.select("key") if keys is None else spark.createDataFrame([(k,) for k in keys], "key bigint")
    table.merge(keys, lambda stored: new if stored is None else stored.join(keys, "key", "left_anti").unionByName(new))


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    table = BucketedTable(spark, scratch, ["key"], n_buckets=8)
    _replace(table, spark, [(k, "old") for k in range(100)])
    before = set(table.read().inputFiles())
    _replace(table, spark, [(7, "new")])
    after = set(table.read().inputFiles())
    assert _rows(table) == sorted((k, "new" if k == 7 else "old") for k in range(100))
    folders = {os.path.dirname(f) for f in before - after}
    assert len(folders) == 1 and len({os.path.dirname(f) for f in before & after}) == 7


def test_rows_can_vanish_and_null_keys_stay(spark, scratch):
    table = BucketedTable(spark, scratch, ["key"], n_buckets=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    _replace(table, spark, [])
    assert _rows(table) == []
    _replace(table, spark, [(None, "a"), (None, "a")])
    _replace(table, spark, [(1, "b"), (2, None)])
    _replace(table, spark, [], keys=[1, 2])
    assert _rows(table) == [(None, "a"), (None, "a")]


def test_merge_without_its_list_is_ignored(spark, scratch):
    table = BucketedTable(spark, scratch, ["key"], n_buckets=2)
    _replace(table, spark, [(1, "a")])
    # As left by a merge that died while it wrote its rows.
    spark.createDataFrame([(1, "half", 0)], COLUMNS + ", _bucket int").write.partitionBy("_bucket").parquet(f"{scratch}/merge=1/rows")
    assert _rows(table) == [(1, "a")]
    _replace(table, spark, [(1, "b")])
    assert _rows(table) == [(1, "b")]


def test_only_own_superseded_buckets_are_removed(spark, scratch):
    _replace(BucketedTable(spark, scratch, ["key"], n_buckets=1), spark, [(1, "an earlier run's")])
    table = BucketedTable(spark, scratch, ["key"], n_buckets=1)
    for value in "abc":
        _replace(table, spark, [(1, value)])
    kept = [n for n in range(4) if os.listdir(f"{scratch}/merge={n}/rows") and os.path.isdir(f"{scratch}/merge={n}/rows/_bucket=0")]
    assert kept == [0, 2, 3]
    assert _rows(table) == [(1, "c")]


def test_rows_outside_the_merged_keys_are_refused(spark, scratch):
    table = BucketedTable(spark, scratch, ["key"], n_buckets=16)
    rows = spark.createDataFrame([(k, "x") for k in range(50)], COLUMNS)
    with pytest.raises(ValueError):
        table.merge(rows.limit(1), lambda stored: rows)
