"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as many times over as it
may repeat.  A document's virtual finish time is the number of words that its
source has served by then, divided by the source's target; half of the
document itself counts, so that a source ends within half a document of its
target.  The queue of all sources is range-sorted by that time and cut where
the words reach the total budget.  Because a source's queue follows a hash, the cut comes down to
one hash limit per source and pass, which every row can test on its own: texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.words import word_count
from tributary.session import materialize

_ROWS_PER_BUCKET = 20_000


@dataclass(frozen=True)
class MixRules:
    """``weights`` repeat over the sources in code-point order, null last;
    ``budget`` is a share of all words; no source is used more than ``max_passes`` times."""

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_passes: int = 2
    max_sources: int = 1_000_000


def source_targets(sizes: dict[str | None, int], rules: MixRules) -> dict[str | None, float]:
    """Words to take from each source.

    The budget is shared by weight.  A source that would exceed its passes is
    held there and its excess shared again among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: rules.weights[i % len(rules.weights)] for i, s in enumerate(names)}
    left, open_sources, targets = rules.budget * sum(sizes.values()), list(names), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > rules.max_passes * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        for s in full:
            targets[s] = float(rules.max_passes * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _place(key: Column, text: Column) -> Column:
    """A row's place in its source's shuffled queue; the same in every run."""
    return F.xxhash64(key, text)


def _finish_time_at(queue: DataFrame, budget: float) -> float:
    """The virtual time at which the range-sorted queue has served ``budget`` words."""
    ordered = materialize(
        queue.select("finish", "size").orderBy("finish").withColumn("part", F.spark_partition_id()), "mix-queue")
    served = 0
    for row in ordered.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect():
        if served + row["size"] >= budget:
            so_far = Window.partitionBy("part").orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)
            inside = ordered.where(F.col("part") == row["part"]).withColumn("served", F.sum("size").over(so_far))
            return inside.where(F.col("served") >= budget - served).agg(F.min("finish")).first()[0]
        served += row["size"]
    return float("inf")


def _sized(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return docs.select(docs[key].alias("key"), docs[source].cast("string").alias("source"),
                       word_count(docs[text]).alias("size"), _place(docs[key], docs[text]).alias("place"))


def source_limits(rows: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """One row per source of the sized ``rows``: ``source``, ``source_size``,
    ``target`` and ``limits``, which holds the last place taken in each pass.

    The table of sources passes through the driver and may hold ``max_sources``
    rows.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(rules.max_sources + 1).collect()
    if len(totals) > rules.max_sources:
        raise ValueError(f"more than {rules.max_sources} sources")
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, rules)
    names = list(sizes)
    sources = spark.createDataFrame(
        [(i, s, sizes[s], targets[s]) for i, s in enumerate(names)], "id int, name string, source_size long, target double")

    # Buckets of neighbouring places let many tasks sum up a source of any size.
    width = float((1 << 64) // (sum(r["n"] for r in totals) // _ROWS_PER_BUCKET + 1) + 1)
    waiting = (rows.where("size > 0").join(sources, F.col("source").eqNullSafe(F.col("name")))
               .select("id", "size", "place", "source_size", "target", F.floor(F.col("place") / width).alias("bucket")))
    earlier = Window.partitionBy("id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (waiting.groupBy("id", "bucket").agg(F.sum("size").alias("words"))
               .select("id", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")))
    in_bucket = Window.partitionBy("id", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    served = materialize(
        waiting.withColumn("words", F.sum("size").over(in_bucket)).join(buckets, ["id", "bucket"])
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(rules.max_passes - 1))))
        .withColumn("words", F.col("words") + F.col("before") + F.col("turn") * F.col("source_size"))
        .select("id", "turn", "place", "size", ((F.col("words") - F.col("size") / 2) / F.col("target")).alias("finish")), "mix-served")
    end = _finish_time_at(served, min(rules.budget * sum(sizes.values()), sum(targets.values())))
    last = {(r["id"], r["turn"]): r["place"] for r in
            served.where(F.col("finish") <= end).groupBy("id", "turn").agg(F.max("place").alias("place")).collect()}
    return spark.createDataFrame(
        [(s, sizes[s], targets[s], [last.get((i, t)) for t in range(rules.max_passes)]) for i, s in enumerate(names)],
        "source string, source_size long, target double, limits array<long>")


def _copies() -> Column:
    """How often a row is taken: once per pass whose limit its place does not exceed."""
    return F.size(F.filter("limits", lambda last: F.col("place") <= last))


def mix_report(docs: DataFrame, rules: MixRules = MixRules(), key: str = "doc_id", text: str = "text",
               source: str = "source") -> DataFrame:
    """One row per input row: key, ``size`` in words, ``source_size``, ``target``
    (words to take from its source) and ``taken`` (words the mix takes from it).

    A null source is a source of its own.  Null and blank texts have no words
    and are not taken.  Rows with equal key and text share one fate.
    """
    rows = materialize(_sized(docs, key, text, source), "mix-sizes")
    limits = source_limits(rows, rules).withColumnRenamed("source", "name")
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("name")), "left")
            .select(F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")))


def mix_documents(docs: DataFrame, rules: MixRules = MixRules(), key: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, a row taken
    twice appearing twice."""
    limits = source_limits(materialize(_sized(docs, key, text, source), "mix-sizes"), rules)
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    taken = (docs.select(row, docs[source].cast("string").alias("source"), _place(docs[key], docs[text]).alias("place"),
                         (word_count(docs[text]) > 0).alias("has_words"))
             .join(limits.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .where("has_words").select("row", _copies().alias("copies")).where("copies > 0"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
