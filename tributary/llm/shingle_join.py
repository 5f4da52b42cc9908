"""Joining texts by the Jaccard similarity of their word shingles.

PartEnum signatures bring similar texts together: texts that share a
signature form a run.  Within a run, bit sketches rule out most pairs (two
sketches differ in no more bits than the sets do in elements).  Two looks at
some of the runs connect most texts by one verified pair each.  The last look
compares all that is left in runs of several components, so no link between
components is lost.  Pairs are verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tributary.llm.components import connected_components
from tributary.llm.memory import tidy
from tributary.llm.part_enum import signatures
from tributary.llm.shared_rows import rows_in_company
from tributary.llm.words import fold_ascii
from tributary.session import materialize

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_BITS = 512
_WIDEST = 1 << 17
#: So many pairs of a run are compared at once.
_BLOCK_PAIRS = 1 << 17
_OUT_ROWS = 20_000
#: Up to so many pairs of keys, some 50 MB, go to every executor; more are joined by a shuffle.
_BROADCAST_ROWS = 2_000_000
#: The first looks at the runs read one in so many signatures: similar texts share dozens.
_SAMPLED = 8
#: In runs of more texts, long texts bring their wide sketches along: short ones would let nearly all pairs pass.
_FEW = 16
#: Longer runs are cut into pieces of about so many texts, and every two pieces are compared on their own.
_PIECE = 2048
#: So many bytes of wide sketches are compared at once.
_BLOCK_BYTES = 1 << 23


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a text,
    A-Z lower-cased; a shorter text is one shingle, a text without words none."""
    own = fold_ascii(text).split() if text else []
    if not own:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, own), np.uint64, len(own))
    width = min(words, len(own))
    rolled = hashes[:len(own) - width + 1].copy()
    for i in range(1, width):
        rolled = rolled * _BASE + hashes[i:len(own) - width + 1 + i]
    return np.unique(rolled)


def sketch(elements: np.ndarray) -> bytes:
    """One bit per bucket of the hashes: whether an odd number of elements fell into it.

    There are at least two buckets per element, up to ``_WIDEST``.
    """
    bits = min(_WIDEST, max(_SKETCH_BITS, 1 << (2 * len(elements)).bit_length()))
    counts = np.bincount((elements * _BASE >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def fold(own: bytes, size: int) -> np.ndarray:
    """The sketch that ``size`` bytes would have held."""
    bits = np.frombuffer(own, np.uint8)
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Key, size, fingerprint, short and wide sketch of every text's shingle set."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            wide = [sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([fold(w, _SKETCH_BITS // 8).tobytes() for w in wide], pa.binary()), pa.array(wide, pa.binary())],
                names=["key", "size", "print", "sketch", "wide"])

    return docs.mapInArrow(run, "key long, size long, print binary, sketch binary, wide binary")


def _plausible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs that their wide sketches do not rule out."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for total, x, y in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                size = min(len(x), len(y))
                bits = int(np.bitwise_count(fold(x, size) ^ fold(y, size)).sum())
                kept.append((100 + percent) * bits <= (100 - percent) * total)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left, right = (profiles.select(F.col("key").alias(k), F.col("size").alias(f"{k}_size"), F.col("wide").alias(f"{k}_wide")) for k in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", F.col("a_size") + F.col("b_size"), "a_wide", "b_wide")
    return joined.mapInArrow(run, "a long, b long")


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row for each signature of each text; copies within a partition sign once."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            keys, found, rows = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = shingle_set(text, words)
                mark = xxh3_128_digest(own.tobytes())
                if not len(own) or mark in seen:
                    continue
                seen.add(mark)
                found.append(signatures(own, percent).view(np.int64))
                keys.append(np.full(len(found[-1]), key, np.int64))
                rows += len(found[-1])
                if rows > 10 * _OUT_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))], names=["signature", "key"])
                    keys, found, rows = [], [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))], names=["signature", "key"])

    return docs.mapInArrow(run, "signature long, key long")


def _crowded(shared: DataFrame, known: DataFrame) -> DataFrame:
    """Runs for a look at every pair, from rows (signature, key).

    Long runs are dealt out: each text goes to one run for every two pieces
    that its own piece is part of, and ``side`` tells the two apart (0 where a
    piece is compared with itself).
    """
    crowds = materialize(shared.groupBy("signature").agg(F.count("*").alias("n")).where(F.col("n") > _FEW), "long-runs")
    if crowds.count() <= _BROADCAST_ROWS:
        crowds = F.broadcast(crowds)
    pieces = F.ceil(F.col("n") / _PIECE)
    own = F.pmod(F.xxhash64("node"), pieces)
    pairs = F.when(F.col("n") > _PIECE, F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda other: F.struct(
        F.xxhash64("signature", F.least(own, other), F.greatest(own, other)).alias("signature"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).cast("byte").alias("side"))))
    alone = F.array(F.struct("signature", F.lit(0).cast("byte").alias("side")))
    sketches = F.when((F.col("n") > _FEW) & (F.col("size") > _SKETCH_BITS), F.col("wide")).otherwise(F.col("sketch"))
    return (shared.join(crowds, "signature", "left").join(known, "key")
            .select(F.explode(F.coalesce(pairs, alone)).alias("run"), "node", "size", sketches.alias("sketch"), "component")
            .select("run.signature", F.col("node").alias("key"), "size", "sketch", "component", "run.side"))


def _close(sketches: np.ndarray, sizes: np.ndarray, rows: slice, percent: int) -> np.ndarray:
    """Which pairs of ``rows`` with all texts of a run may be similar enough."""
    bits = np.bitwise_count(sketches[rows, None] ^ sketches[None]).sum(axis=2, dtype=np.int64)
    total = sizes[rows, None] + sizes[None]
    return (100 + percent) * bits <= (100 - percent) * total


def _still_close(wide: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs (a, b) the wide sketches of a run do not rule out."""
    step = _BLOCK_BYTES // wide[0].nbytes + 1
    bits = [np.bitwise_count(wide[a[i:i + step]] ^ wide[b[i:i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), step)]
    return (100 + percent) * np.concatenate([np.empty(0, np.int64), *bits]) <= (100 - percent) * (sizes[a] + sizes[b])


def _run_pairs(keys: np.ndarray, sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, sides: np.ndarray, percent: int,
               every: bool) -> Iterator[np.ndarray]:
    """Pairs of a run to verify, between texts of different labels and sides.

    Without ``every``, a text is paired with the first text that is close to
    it and each of those with the first one closer to the front.
    """
    width = min(map(len, sketches))
    wide = np.frombuffer(b"".join(s if len(s) == width else fold(s, width).tobytes() for s in sketches), np.uint64).reshape(len(keys), -1)
    short = wide
    while short.shape[1] > _SKETCH_BITS // 64:
        short = short[:, :short.shape[1] // 2] ^ short[:, short.shape[1] // 2:]
    block = _BLOCK_PAIRS // len(keys) + 1
    for start in range(0, len(keys), block):
        end = min(start + block, len(keys))
        # Only texts further ahead are partners, so the rest of the run isn't looked at.
        close = _close(short[:end], sizes[:end], slice(start, end), percent)
        close &= labels[start:end, None] != labels[None, :end]
        close &= np.arange(end)[None] < np.arange(start, end)[:, None]
        if sides[0]:
            close &= sides[start:end, None] != sides[None, :end]
        if every:
            a, b = np.nonzero(close)
            if short is not wide:
                kept = _still_close(wide, sizes, start + a, b, percent)
                a, b = a[kept], b[kept]
        else:
            a = np.flatnonzero(close.any(axis=1))
            b = close[a].argmax(axis=1)
        if len(a):
            yield np.stack([keys[b], keys[start + a]], axis=1)


def _candidates(runs: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct pairs to verify from rows (signature, key, size, sketch, component, side)."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> Iterator[np.ndarray]:
            signature, keys, sizes, labels, sides = (table.column(c).to_numpy() for c in ("signature", "key", "size", "component", "side"))
            starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            for a, b in zip(starts.tolist(), np.append(starts[1:], len(keys)).tolist()):
                if b - a > 1 and (labels[a:b] != labels[a]).any():
                    sketches = table.column("sketch").slice(a, b - a).to_pylist()
                    yield from _run_pairs(keys[a:b], sizes[a:b], sketches, labels[a:b], sides[a:b], percent, every)

        def complete() -> Iterator[np.ndarray]:
            waiting = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                table = pa.Table.from_batches([batch])
                table = pa.concat_tables([waiting, table]) if waiting is not None else table
                signature = table.column("signature").to_numpy()
                cut = int(np.searchsorted(signature, signature[-1]))  # the last run may go on
                if cut:
                    yield from pairs(table.slice(0, cut))
                waiting = table.slice(cut)
            if waiting is not None:
                yield from pairs(waiting)

        def rows(unique: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(unique[:, 0]), pa.array(unique[:, 1])], names=["a", "b"])

        found, n = [np.empty((0, 2), np.int64)], 0
        for some in complete():
            found.append(some)
            n += len(some)
            if n > _OUT_ROWS:
                found = [np.unique(np.concatenate(found), axis=0)]
                n = len(found[0])
                if n > _OUT_ROWS // 2:
                    yield rows(found[0])
                    found, n = [found[0][:0]], 0
        yield rows(np.unique(np.concatenate(found), axis=0))

    ordered = runs.repartition("signature").sortWithinPartitions("signature", "key")
    pairs = ordered.mapInArrow(run, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("n"))
    if every:
        return pairs.select("a", "b")
    return pairs.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b), a below b, whose whole shingle sets are similar enough.

    Each text travels once per pair to the group of its ``a``, which comes first there.
    """
    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, np.empty(0, np.uint64)
        for batch in batches:
            kept = []
            for a, b, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = shingle_set(text, words)
                if a != group:
                    group, first = a, own
                    kept.append(False)
                    continue
                both = np.sort(np.concatenate([first, own]))
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    members = materialize(pairs.select("a", F.col("b").alias("b")).unionAll(pairs.select("a", F.col("a").alias("b")).distinct()), "similar-pairs")
    if members.count() <= _BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = docs.join(members, docs["key"] == members["b"]).select("a", "b", "text")
    return texts.repartition("a").sortWithinPartitions("a", "b").mapInArrow(verify, "a long, b long")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest key that it can reach by links.

    Two texts link when their sets have a Jaccard similarity of at least
    ``percent`` %.  Keys are distinct integers.  Texts without words have no
    shingles and link with nothing; equal texts link whatever their number,
    and are compared with others once.
    """
    source = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    profiles = materialize(_profiles(source, words), "shingle-profiles")
    first = profiles.where("size > 0").groupBy("print").agg(F.min("key").alias("first"))
    profiles = materialize(profiles.join(first, "print", "left").select("key", "first", "size", "sketch", "wide"), "shingle-profiles")

    shared = materialize(rows_in_company(_signed(source, words, percent), "signature"), "shared-signatures")
    links, labels = None, None
    for sampled in (True, True, False):
        # Texts with equal sets answer to the first of them.
        known = profiles.select("key", F.col("first").alias("node"), "size", "sketch", "wide")
        known = (known.withColumn("component", F.col("node")) if labels is None else
                 known.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
        if sampled:
            runs = (shared.where(F.pmod("signature", F.lit(_SAMPLED)) == 0).join(known, "key")
                    .select("signature", F.col("node").alias("key"), "size", "sketch", "component", F.lit(0).cast("byte").alias("side")))
        else:
            runs = _crowded(shared, known)
        pairs = materialize(_plausible(_candidates(runs, percent, every=not sampled), profiles, percent), "similar-pairs")
        if not pairs.isEmpty():
            found = materialize(_links(pairs, source, words, percent), "similar-pairs")
            links = found if links is None else links.unionAll(found)
            labels = connected_components(links)
    result = profiles.select("key", "size", F.coalesce("first", "key").alias("node"))
    result = (result.withColumn("component", F.col("node")) if labels is None else
              result.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    return result.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest key of their component."""
    groups = similar_texts(docs, words, percent, key, text)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)
