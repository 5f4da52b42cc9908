"""Shards: every row once, gapless slots, near equal bytes, copies together."""

from __future__ import annotations

import random
from collections import defaultdict

from tributary.llm.histogram_shards import ShardRules, shard_by_bytes

SCHEMA = "doc_id long, text string, shard string"


def _check(frame, rules, spare):
    rows = shard_by_bytes(frame, rules).collect()
    slots, weight = defaultdict(list), [0] * rules.shards
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        weight[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert len(rows) == frame.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(weight) - min(weight) <= spare
    return rows


def test_equal_bytes_with_odd_and_long_texts(spark):
    pick = random.Random(4)
    rows = [(i, "é" * int(pick.paretovariate(1) * 20) if i % 50 else None, "x") for i in range(4000)]
    longest = max(len((t or "").encode()) for _, t, _ in rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for part_bytes in (1 << 30, 9000):  # one and several exchanged parts to a shard
        got = _check(frame, ShardRules(shards=7, part_bytes=part_bytes), 2 * longest + 1000)
        assert {(r["doc_id"], r["text"]) for r in got} == {r[:2] for r in rows}


def test_a_text_held_by_a_third_of_all_rows_is_spread(spark):
    frame = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i}" * 2, "") for i in range(6000)], SCHEMA)
    got = _check(frame, ShardRules(shards=8), 300)
    assert len({r["shard"] for r in got if r["text"] == "same text"}) > 4


def test_few_copies_stay_together(spark):
    frame = spark.createDataFrame([(i, f"text number {i // 3} " * 5, "") for i in range(6000)], SCHEMA)
    homes = defaultdict(set)
    for r in _check(frame, ShardRules(shards=8), 2000):
        homes[r["text"]].add(r["shard"])
    assert all(len(s) == 1 for s in homes.values())


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, None, "")], SCHEMA)
    assert len(shard_by_bytes(few).collect()) == 3
    assert shard_by_bytes(few.where("doc_id = 9")).collect() == []
