"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their key.  To find the keys
that part this order into equal shares, each partition counts the bytes and
rows between candidate keys; the sums are exact, and new candidates are placed
only around shares that are not met yet.  Then every row knows its place and
the table is exchanged once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

_WIDTH = 16  # bytes of a sort key: two 64-bit hashes
_HALF = 1 << 64
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


@dataclass(frozen=True)
class ShardRules:
    """A splitter may miss its share by ``tolerance`` of a part.  A shard is
    exchanged in as many parts of up to ``part_bytes`` as it needs."""

    shards: int = 16
    tolerance: float = 0.01
    part_bytes: int = 128 << 20
    probes: int = 32


@dataclass(frozen=True)
class Bucket:
    """What lies from the key ``start`` up to the next bucket."""

    start: int
    bytes_before: int
    rows_before: int
    n_bytes: int
    low: int
    high: int


def _sort_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of signed 64-bit hashes as 16-byte strings that sort alike."""
    pairs = np.stack([first, second], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view(f"S{_WIDTH}").ravel()


def _as_strings(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(_WIDTH, "big") for k in keys], f"S{_WIDTH}")


def _as_number(key: bytes) -> int:
    return int.from_bytes(key.ljust(_WIDTH, b"\0"), "big")  # numpy drops closing zero bytes


def histogram(keys: DataFrame, starts: list[int]) -> list[Bucket]:
    """Exact counts of ``keys`` (first, second, size) in the buckets that begin at
    the sorted ``starts``, of which the first is 0."""
    edges = _as_strings(starts[1:])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes, n_rows = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        ends: dict[int, tuple[bytes, bytes]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _sort_keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            order = found.argsort()
            found, sizes = found[order], batch.column(2).to_numpy()[order]
            bucket = np.searchsorted(edges, found, side="right")
            used, at = np.unique(bucket, return_index=True)
            n_bytes[used] += np.add.reduceat(sizes, at)
            n_rows += np.bincount(bucket, minlength=len(starts))
            for b, low, high in zip(used.tolist(), found[at].tolist(), found[np.append(at[1:], len(found)) - 1].tolist()):
                old = ends.get(b, (low, high))
                ends[b] = min(low, old[0]), max(high, old[1])
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array(ends, pa.int32()), "n_bytes": n_bytes[list(ends)], "n_rows": n_rows[list(ends)],
            "low": pa.array([low for low, _ in ends.values()], pa.binary()), "high": pa.array([high for _, high in ends.values()], pa.binary())})

    counted = {r["bucket"]: r for r in
               keys.mapInArrow(count, "bucket int, n_bytes long, n_rows long, low binary, high binary").groupBy("bucket")
               .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"), F.min("low").alias("low"), F.max("high").alias("high"))
               .collect()}
    buckets, bytes_before, rows_before = [], 0, 0
    for i, start in enumerate(starts):
        r = counted.get(i)
        buckets.append(Bucket(start, bytes_before, rows_before, r["n_bytes"] if r else 0,
                              _as_number(r["low"]) if r else start, _as_number(r["high"]) if r else start))
        if r:
            bytes_before, rows_before = bytes_before + r["n_bytes"], rows_before + r["n_rows"]
    return buckets


def _new_probes(bucket: Bucket, n: int) -> set[int]:
    """Up to ``n`` keys that part the bucket; between texts where it holds several, else inside the one."""
    unit = _HALF if bucket.low // _HALF != bucket.high // _HALF else 1
    low, high = bucket.low // unit, bucket.high // unit
    return {(high - (high - low) * i // n) * unit for i in range(n)} - {low * unit}


def find_splitters(keys: DataFrame, rules: ShardRules) -> list[Bucket]:
    """The parts to exchange, ``len / rules.shards`` of them to a shard.

    A part begins within ``tolerance`` of its equal share.  A text with all its
    copies is divided only where its bytes exceed that.
    """
    buckets = histogram(keys, [0])
    total = buckets[0].n_bytes
    n_parts = rules.shards * max(1, math.ceil(total / rules.shards / rules.part_bytes))
    spare = rules.tolerance * total / n_parts
    while True:
        before = [b.bytes_before for b in buckets]
        ends = before[1:] + [total]
        starts, kept, open_shares = [0], {0}, Counter()
        for part in range(1, n_parts):
            share = total * part / n_parts
            at = bisect_right(before, share) - 1
            missed = share - before[at], ends[at] - share
            around = [b.start for b in buckets[at:at + 2]]
            starts.append(around[0] if missed[0] <= missed[1] else around[-1])
            kept.update(around)
            open_shares[at] += min(missed) > spare and buckets[at].low < buckets[at].high
        probes = {p for at, n in open_shares.items() if n for p in _new_probes(buckets[at], rules.probes * n)}
        if not probes:
            known = {b.start: b for b in buckets}
            return [known[s] for s in starts]
        buckets = histogram(keys, sorted(kept | probes))


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and its closing newline; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(docs: DataFrame, rules: ShardRules = ShardRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot`` (0, 1, ... in its shard).

    Shards hold nearly equal bytes.  Null and empty texts count as one byte.
    Copies of a text lie side by side, in one shard unless they alone outweigh
    the tolerance.  Rows equal in key and text cannot be parted.  Columns of
    ``docs`` named shard or slot are replaced.  The result lies in shard order,
    several partitions to a large shard.
    """
    hashes = F.xxhash64(docs[text]), F.xxhash64(docs[key], docs[text])
    parts = find_splitters(materialize(docs.select(*hashes, row_bytes(docs[text])), "shard-keys"), rules)
    edges = _as_strings([p.start for p in parts[1:]])
    per_shard = len(parts) // rules.shards
    slots = np.array([p.rows_before - parts[i - i % per_shard].rows_before for i, p in enumerate(parts)])

    @F.pandas_udf("part int, shard int, before long")
    def place(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(edges, _sort_keys(first.to_numpy(), second.to_numpy()), side="right")
        return pd.DataFrame({"part": part, "shard": part // per_shard, "before": slots[part]})

    own = [c for c in docs.columns if c not in ("shard", "slot")]
    in_part = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    return (docs.select(F.struct(*(docs[c] for c in own)).alias("row"), hashes[0].alias("first"), hashes[1].alias("second"))
            .withColumn("place", place("first", "second"))
            .repartitionById(len(parts), F.col("place.part")).sortWithinPartitions("first", "second")
            .select("row.*", "place.shard", (F.col("place.before") + in_part).alias("slot")))
