"""Reproducible stratified splits and folds.

Membership depends only on a seed and the sample key: rows are ordered
within their class by a seeded hash, so any partitioning, row order or
re-run gives the same split.  Ranking a class by a window partitioned on the
class alone would put a whole class in one task; instead each class is cut
into hash buckets (the bucket is the top bits of the hash, so bucket order
is hash order), rows are ranked inside their (class, bucket), and a small
table of cumulative bucket counts turns that into the rank within the class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary import presets

LABEL = presets.LABEL_COLUMN
BUCKET_BITS = 10  # 1024 buckets per class


def seeded_hash(seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(presets.SAMPLE_KEY))


def rank_in_class(rows: DataFrame, seed: int, salt: str, name: str = "class_rank",
                  bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Adds the 1-based rank of each row within its class, in seeded-hash order."""
    h = seeded_hash(seed, salt)
    hashed = rows.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bucket_bits))
    # One row per (class, bucket): at most classes * 2 ** bucket_bits rows.
    sizes = hashed.groupBy(LABEL, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(LABEL).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(LABEL, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(LABEL, "_bucket").orderBy("_h", presets.SAMPLE_KEY)
    return (
        hashed.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), [LABEL, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_h", "_bucket", "_local", "_offset")
    )


def train_quotas(class_counts: dict[int, int], test_size: float = presets.TEST_SIZE) -> dict[int, int]:
    """Training places per class: ``n_test = ceil(test_size * N)``, the rest
    shared in proportion, leftover places to the largest remainders (ties to
    the lower class code).  Exact integer arithmetic."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    quota = {c: (n_train * m) // n for c, m in class_counts.items()}
    left = n_train - sum(quota.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((n_train * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        quota[c] += 1
    return quota


def _last_places(labelled: DataFrame, quota: dict[int, int], h: Column, sizes: dict[int, list[tuple[int, int]]]) -> list | None:
    """(class, hash, key) of the row that takes each class's last place, or None if its copies take the next one too.

    Only the rows of the bucket in which a class's places run out are ranked.
    """
    key = presets.SAMPLE_KEY
    wanted = []
    for c, places in quota.items():
        for bucket, n in sorted(sizes[c]):
            if 0 < places <= n:
                wanted.append((c, bucket, places))
            places -= n
    if not wanted:
        return []
    near = F.lit(False)
    for c, bucket, _ in wanted:
        near = near | ((F.col(LABEL) == c) & (F.col("_bucket") == bucket))
    ranked = (labelled.select(LABEL, key, h.alias("_h")).withColumn("_bucket", F.shiftright("_h", 64 - BUCKET_BITS)).where(near)
              .withColumn("_n", F.row_number().over(Window.partitionBy(LABEL, "_bucket").orderBy("_h", key))))
    places = {c: n for c, _, n in wanted}
    at = F.element_at(F.create_map(*[F.lit(x) for pair in places.items() for x in pair]), F.col(LABEL))
    found = {(int(r[LABEL]), r["_n"] - places[int(r[LABEL])]): (r["_h"], r[key])
             for r in ranked.where((F.col("_n") == at) | (F.col("_n") == at + 1)).collect()}
    if any(found[c, 0] == found.get((c, 1)) for c in places):
        return None
    return [(c, *found[c, 0]) for c in places]


def stratified_split(labelled: DataFrame, test_size: float = presets.TEST_SIZE, seed: int = presets.SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-class proportions.

    The sizes of the hash buckets are collected to fix the quotas and to find the row
    that takes each class's last place.  Comparing with it then needs no shuffle.
    """
    h, key = seeded_hash(seed, "split"), F.col(presets.SAMPLE_KEY)
    sizes: dict[int, list[tuple[int, int]]] = {}
    for r in (labelled.groupBy(LABEL, F.shiftright(h, 64 - BUCKET_BITS).alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("n")).collect()):
        sizes.setdefault(int(r[LABEL]), []).append((r["_bucket"], int(r["n"])))
    quota = train_quotas({c: sum(n for _, n in found) for c, found in sizes.items()}, test_size)
    last = _last_places(labelled, quota, h, sizes)
    if last is None:
        limit = F.element_at(F.create_map(*[F.lit(x) for pair in quota.items() for x in pair]), F.col(LABEL))
        ranked = rank_in_class(labelled, seed, "split")
        return ranked.withColumn("split", F.when(F.col("class_rank") <= limit, "train").otherwise("test")).drop("class_rank")
    train = F.lit(False)
    for c, last_hash, last_key in last:
        # Nulls come first.
        upto = key.isNull() if last_key is None else F.coalesce(key <= last_key, F.lit(True))
        train = train | ((F.col(LABEL) == c) & ((h < last_hash) | ((h == last_hash) & upto)))
    return labelled.withColumn("split", F.when(train, "train").otherwise("test"))


def stratified_folds(train: DataFrame, n_folds: int = presets.N_FOLDS, seed: int = presets.SEED) -> DataFrame:
    """Adds ``fold`` (0..n_folds-1): within each class and overall, fold sizes differ by at most one.

    Classes are dealt round-robin in code order, each continuing where the
    previous class stopped.
    """
    counts = sorted((int(r[LABEL]), int(r["n"])) for r in
                    train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect())
    start, pairs = 0, []
    for c, m in counts:
        pairs += [F.lit(c), F.lit(start % n_folds)]
        start += m
    offset = F.element_at(F.create_map(*pairs), F.col(LABEL)) if pairs else F.lit(0)
    ranked = rank_in_class(train, seed, "fold")
    return ranked.withColumn("fold", F.pmod(offset + F.col("class_rank") - 1, F.lit(n_folds)).cast("int")) \
        .drop("class_rank")
