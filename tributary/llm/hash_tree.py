"""A hash tree over the rows of a table, with an inclusion proof for every row.

Each group of rows forms a tree over its leaves in key order, and the groups'
roots form a tree on top.  Trees are worked through by time-forward processing:
nodes are visited in the order of their labels, and a priority queue hands each
the digests that its children sent ahead.  A reversed sweep then hands every node
the rest of its proof, down to the leaves.  A task holds the queue of one block, a
subtree of 4,096 nodes; Spark's sorted exchange carries the messages between
blocks, so that no tree is gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.operators.ranking import global_rank
from tributary.session import materialize

_PROOF = "array<string>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _sweep_up(digests: Sequence[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest ``levels`` above the nodes, and each inner node's label with its children, in label order."""
    queue = [((1, i // 2), i, d) for i, d in enumerate(digests)] if levels else []
    nodes, digest = [], digests[0]
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        nodes.append((label, children))
        level, at = label
        if level < levels:
            heappush(queue, ((level + 1, at // 2), at, digest))
    return digest, nodes


def _sweep_down(nodes: list[tuple[tuple[int, int], list[str]]], rest: list[str]) -> list[list[str]]:
    """The proof of each lowest node of a block, whose own root has the proof ``rest``.

    One entry per level: ``<`` or ``>`` and the sibling that stands before or
    after, or nothing where there is none.
    """
    waiting = {nodes[-1][0]: rest} if nodes else {}
    proofs = [] if nodes else [rest]
    for (level, at), children in reversed(nodes):
        after = waiting.pop((level, at))
        sent = [[""] + after] if len(children) == 1 else [[">" + children[1]] + after, ["<" + children[0]] + after]
        if level == 1:
            proofs += reversed(sent)
        else:
            waiting |= {(level - 1, 2 * at + i): proof for i, proof in enumerate(sent)}
    return proofs[::-1]


def _in_order(block: pa.Table, height: int) -> tuple[pa.Table, int]:
    """The sorted nodes of a block, and the levels from them to its top."""
    return block.sort_by("at"), min(height, (block.column("n")[0].as_py() - 1).bit_length())


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (tree, at, n, digest), then the roots of their blocks, and so on up to one root per tree.

    ``n`` is the number of a tree's nodes in the tier, ``at`` a node's place among them.
    """
    def fold(block: pa.Table) -> pa.Table:
        block, levels = _in_order(block, height)
        digest, _ = _sweep_up(block.column("digest").to_pylist(), levels)
        first = {c: block.column(c)[0].as_py() for c in ("tree", "at", "n")}
        return pa.table({"tree": [first["tree"]], "at": [first["at"] >> height], "n": [(first["n"] - 1 >> height) + 1], "digest": [digest]})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tiers.append(materialize(
            tiers[-1].select("tree", "at", "n", "digest").groupBy("tree", F.shiftright("at", height).alias("block"))
            .applyInArrow(fold, "tree long, at long, n long, digest string"), "tree-tier"))
    return tiers


def _prove(tiers: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The nodes of the lowest tier with their ``proof``; ``roots`` has that of each tree's
    root (tree, proof), and more columns that every node of the tree inherits."""
    inherited = [f for f in roots.schema if f.name != "tree"]
    above = roots.withColumn("at", F.lit(0).cast("long"))
    if len(tiers) == 1:
        return tiers[0].join(above, ["tree", "at"])
    for tier in reversed(tiers[:-1]):
        def hand_down(block: pa.Table, top: pa.Table) -> pa.Table:
            block, levels = _in_order(block, height)
            _, nodes = _sweep_up(block.column("digest").to_pylist(), levels)
            for field in inherited:
                value = top.column(field.name)[0].as_py()
                values = _sweep_down(nodes, value) if field.name == "proof" else [value] * len(block)
                block = block.append_column(field.name, pa.array(values, top.schema.field(field.name).type))
            return block

        schema = StructType([*tier.schema, *inherited])
        above = (tier.groupBy("tree", F.shiftright("at", height).alias("block"))
                 .cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(hand_down, schema))
        if tier is not tiers[0]:
            above = above.select("tree", "at", *(f.name for f in inherited))
    return above


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (group, key, digest, ...) with tree, at and n; and the number of trees' roots to expect."""
    in_order = materialize(
        leaves.orderBy(F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "tree-leaves")
    # A group's rows lie in neighbouring partitions: one run in each.
    runs = materialize(in_order.groupBy("group", "part").agg(F.count("*").alias("size"), F.min("row").alias("first")), "tree-runs")
    trees = global_rank(runs.groupBy("group").agg(F.sum("size").alias("n")), [F.col("group").asc_nulls_first()], "tree")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(trees.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name")))
            .select("name", F.col("part").alias("in_part"), (F.col("before") - F.col("first")).alias("shift"), F.col("tree").cast("long"), "n"))
    placed = (in_order.join(runs, (F.col("part") == F.col("in_part")) & F.col("group").eqNullSafe(F.col("name")))
              .withColumn("at", F.col("row") + F.col("shift")).drop("name", "in_part", "part", "row", "shift"))
    return placed, trees


def prove_rows(leaves: DataFrame, height: int = 12) -> DataFrame:
    """``leaves`` with ``subroot`` (the root of the row's group), ``root`` (that of the
    whole table) and ``proof``, which leads from the row's digest to the root.

    ``leaves`` has ``group``, ``key``, ``digest`` and any other columns but those named
    above or tree, at, n, part, row.  Groups and the rows in them are ordered by
    name and key, nulls first; rows of equal key are ordered by digest.  Every two
    consecutive nodes hash to one of the next level, a last odd one alone, until one
    is left; a lone row is its own subroot.  An empty table has no rows and no root.  A task
    works on subtrees of ``height`` levels.
    """
    placed, trees = _placed(leaves)
    tiers = _tiers(placed, height)
    n_trees = trees.count()
    subroots = (tiers[-1].select((F.col("tree") - 1).alias("at"), "digest")
                .select(F.lit(0).cast("long").alias("tree"), "at", F.lit(n_trees).cast("long").alias("n"), "digest"))
    top = _tiers(subroots, height)
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    proven = _prove(top, root, height).select((F.col("at") + 1).alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _prove(tiers, materialize(proven, "tree-roots"), height).drop("tree", "at", "n")


def sibling_digests(proof: str = "proof") -> Column:
    """The digests of a proof, in order."""
    return F.transform(F.filter(proof, lambda s: s != ""), lambda s: F.substring(s, 2, 64))


def fold_proof(digest: Column, proof: str = "proof") -> Column:
    """The root to which a row's digest leads by its proof; the table's root if the row is unchanged."""
    def step(so_far: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, so_far)).otherwise(F.concat(so_far, other)), 256)

    return F.aggregate(proof, digest, step)
