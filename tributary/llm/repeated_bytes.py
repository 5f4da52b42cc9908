"""Removing byte strings that occurred before, anywhere in a corpus.

Comparing every suffix of every text would move hundreds of bytes per byte.
Every window of ``length`` bytes is instead known by its anchor, the smallest
hash among its ``GRAM``-byte grams: equal windows have equal anchors at equal
places.  Only anchors that occur twice are followed up.  Their suffixes are
sorted in runs, exchanged front-coded and merged by a loser tree, which
brings equal surroundings together; a suffix whose whole surroundings came
earlier is repeated throughout, and the windows of the others are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared_rows import rows_in_company
from tributary.llm.suffix_merge import decode, front_code, merge_runs
from tributary.session import materialize

GRAM = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_SUFFIXES_PER_PART = 100_000
_WINDOW_BYTES = 2_000_000
#: Spans of up to so many texts and bytes go to every executor; more are joined by a shuffle.
_BROADCAST_ROWS, _BROADCAST_BYTES = 400_000, 32_000_000
_RUN = "part int, shared binary, rests binary, sizes binary, rights binary, keys binary, starts binary"


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Scrambled hashes of all ``length``-byte grams, by doubling the gram."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    bytes_ = (data.astype(np.uint64) + np.uint64(1)) * _BASE
    bytes_ ^= bytes_ >> np.uint64(29)
    hashes, width, factor = bytes_, 1, np.array([0xBF58476D1CE4E5B9], np.uint64)
    first = factor
    for bit in bin(length)[3:]:
        hashes = hashes[:-width] * factor + hashes[width:]
        width, factor = 2 * width, factor * factor
        if bit == "1":
            hashes = hashes[:-1] * first + bytes_[width:]
            width, factor = width + 1, factor * first
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _BASE
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with one anchor: the anchor's hash and place, first and last window."""
    if len(data) < length:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    hashes = gram_hashes(data, GRAM)
    # The hash above, the place below: the smallest is the leftmost of the smallest hashes.
    lowest = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    span, covered = length - GRAM + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    place = (lowest & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    return hashes[place[first]], place[first], first, last


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found, keys = [], []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    hashes, place, first, last = anchors(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), length)
                    found.append((hashes.view(np.int64), place << 16 | (place - first) << 8 | (place - last)))
                    keys.append(np.full(len(place), key, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate(keys)),
                     pa.array(np.concatenate([f[1] for f in found]))], names=["anchor", "key", "place"])

    return texts.mapInArrow(run, "anchor long, key long, place long")


def _sorted_runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Front-coded runs of the surroundings of repeated anchors, dealt to parts by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_part: dict[int, list[tuple[bytes, int, int, int]]] = {}
            spots = batch.column(2).flatten()
            place, packed = (spots.field(1).to_numpy() >> 16), spots.field(1).to_numpy()
            columns = ((spots.field(0).to_numpy() % parts), place, place - (packed >> 8 & 255), place - (packed & 255) + length)
            own = zip(*(c.tolist() for c in columns))
            counts = batch.column(2).value_lengths().to_pylist()
            for key, text, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), counts):
                data = text.encode("utf-8", "surrogatepass")
                for part, anchor, first, end in islice(own, n):
                    by_part.setdefault(part, []).append((data[anchor:end] + data[first:anchor], end - anchor, key, first))
            rows = []
            for part, entries in by_part.items():
                entries.sort()
                strings, rights, keys, starts = zip(*entries)
                rows.append((part, *front_code(strings), bytes(map(len, strings)), bytes(rights),
                             np.array(keys, np.int64).tobytes(), np.array(starts, np.int64).tobytes()))
            columns = list(zip(*rows)) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                names=["part", "shared", "rests", "sizes", "rights", "keys", "starts"])

    return texts.mapInArrow(run, _RUN)


def _repeated_windows(group: list[tuple[bytes, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans of ``group`` (surroundings, key, start) covered by windows that came earlier."""
    sizes = np.array([len(g[0]) for g in group])
    ends = np.cumsum(sizes)
    hashes = gram_hashes(np.frombuffer(b"".join(g[0] for g in group), np.uint8), length)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(group)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    window = hashes[(ends - sizes)[owner] + offset]
    keys, starts = np.array([g[1] for g in group]), np.array([g[2] for g in group])
    order = np.lexsort((starts[owner] + offset, keys[owner], window))
    repeated = np.zeros(len(window), bool)
    repeated[order[1:]] = window[order[1:]] == window[order[:-1]]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (repeated * (owner + 1)), [0]])))
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        if repeated[a]:
            start = int(starts[owner[a]] + offset[a])
            yield int(keys[owner[a]]), start, start + (b - a) + length - 1


def _merge_part(runs: pa.Table, length: int) -> pa.Table:
    """Merges the runs of one part into spans of repeated bytes."""
    def entries(row: dict) -> Iterator:
        tags = list(zip(row["rights"], np.frombuffer(row["keys"], np.int64).tolist(), np.frombuffer(row["starts"], np.int64).tolist()))
        return decode(row["shared"], row["rests"], row["sizes"], tags)

    spans: list[tuple[int, int, int]] = []
    group: list[tuple[bytes, int, int]] = []
    alone, pending, pending_bytes = 0, [], 0
    last, last_right = b"", -1
    for shared, string, (right, key, start) in merge_runs([entries(r) for r in runs.to_pylist()]):
        if shared == len(string) == len(last) and right == last_right:
            spans.append((key, start, start + len(string)))
            continue
        if shared < GRAM:
            if len(group) - alone > 1:  # one surroundings per anchor has nothing to compare with
                pending_bytes += sum(len(g[0]) for g in group[alone:])
            else:
                del group[alone:]
            alone = len(group)
            if pending_bytes > _WINDOW_BYTES:
                spans += _repeated_windows(group, length)
                group, alone, pending_bytes = [], 0, 0
        group.append((string[right:] + string[:right], key, start))
        last, last_right = string, right
    if len(group) - alone == 1:
        group.pop()
    if group:
        spans += _repeated_windows(group, length)
    columns = list(zip(*spans)) if spans else [()] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["key", "start", "end"])


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the spans of each text that touch or overlap; starts and ends in turn, as 64-bit integers."""
    for batch in batches:
        found = []
        for spans in batch.column(1).to_pylist():
            merged: list[int] = []
            for span in spans:
                if merged and span["start"] <= merged[-1]:
                    merged[-1] = max(merged[-1], span["end"])
                else:
                    merged += span["start"], span["end"]
            found.append(np.array(merged, np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["key", "spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte is removed that lies in a string of ``length`` bytes that also
    starts earlier: in a text with a smaller key, or further ahead in the same
    text.  Texts are taken as UTF-8 and judged as they came; ``kept`` joins the
    remaining bytes.  Null texts are empty.  Keys are distinct integers.
    """
    if not GRAM <= length < 190:
        raise ValueError(f"length must be from {GRAM} to 189")
    source = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    repeated = materialize(rows_in_company(_anchor_rows(source, length), "anchor"), "repeated-anchors")
    parts = repeated.count() // _SUFFIXES_PER_PART + 1
    spots = repeated.groupBy("key").agg(F.collect_list(F.struct("anchor", "place")).alias("spots"))
    runs = _sorted_runs(source.join(spots, "key").select("key", "text", "spots"), length, parts)
    spans = runs.groupBy("part").applyInArrow(lambda group: _merge_part(group, length), "key long, start long, end long")
    ordered = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    cuts = materialize(ordered.mapInArrow(_join_spans, "key long, spans binary"), "repeated-spans")
    size = cuts.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.length("spans")), F.lit(0)).alias("bytes")).first()
    if size["rows"] <= _BROADCAST_ROWS and size["bytes"] <= _BROADCAST_BYTES:
        cuts = F.broadcast(cuts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (value or "").encode("utf-8", "surrogatepass")
                ends = [0, *np.frombuffer(spans or b"", np.int64).tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((len(data), len(data) - len(kept), len(ends) // 2 - 1, kept))
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return (source.join(cuts, "key", "left").select("key", "text", "spans")
            .mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key))
