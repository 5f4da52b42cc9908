"""The hash tree against a plain recursive one, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tributary.llm import hash_tree

SCHEMA = "key long, group string, text string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each node's siblings from the bottom up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    root, above = _tree([_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)])
    return root, [nodes[i ^ 1:(i ^ 1) + 1] + above[i // 2] for i in range(len(nodes))]


@pytest.mark.parametrize("height", [12, 2])  # whole trees, and trees of many blocks
def test_roots_and_proofs(spark, height):
    sizes = {None: 3, "": 1, "Z": 2, "en": 77, "fr": 16, "é": 5}
    rows = [(i * 7 % 1000, g, None if i % 9 == 0 else f"text {i} é") for g, n in sizes.items() for i in range(n)]
    leaves = (spark.createDataFrame(rows, SCHEMA).repartition(4)
              .select("group", "key", hash_tree.row_digest([F.col("key"), F.col("text")]).alias("digest"), F.lit(1).alias("extra")))
    got = {(r["group"], r["key"]): r for r in
           hash_tree.prove_rows(leaves, height).withColumn("siblings", hash_tree.sibling_digests())
           .withColumn("folded", hash_tree.fold_proof(F.col("digest"))).withColumn("other", hash_tree.fold_proof(F.sha2(F.lit("x"), 256))).collect()}

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {g: sorted((k, _hash(value(k), value(t))) for k, h, t in rows if h == g) for g in sizes}
    trees = {g: _tree([d for _, d in own]) for g, own in groups.items()}
    root, tops = _tree([trees[g][0] for g in sizes])  # the names above stand in byte order
    assert len(got) == len(rows)
    for (g, own), top in zip(groups.items(), tops):
        for (key, digest), proof in zip(own, trees[g][1]):
            r = got[g, key]
            assert (r["digest"], r["subroot"], r["root"], r["siblings"]) == (digest, trees[g][0], root, proof + top)
            assert r["folded"] == root != r["other"]


def test_one_row_repeated_rows_and_none(spark):
    leaves = spark.createDataFrame([("a", 1, "d")], "group string, key long, digest string")
    assert [(r["subroot"], r["root"], r["proof"]) for r in hash_tree.prove_rows(leaves).collect()] == [("d", "d", [])]
    twice = hash_tree.prove_rows(leaves.unionAll(leaves)).collect()
    assert {r["root"] for r in twice} == {_hash("d", "d")} and len(twice) == 2
    assert hash_tree.prove_rows(leaves.where("key = 2")).collect() == []
