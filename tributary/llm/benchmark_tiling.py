"""Finding benchmark passages in documents by greedy string tiling.

Five-word runs shared with a benchmark item name the pairs worth comparing.
For each pair the longest common run of unmarked words is marked again and
again, so passages are found in whatever order their parts stand.  Common
runs are found by comparing running Karp-Rabin hashes of all windows of a
length.  A document holds an item when the marked runs cover enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


@dataclass(frozen=True)
class TilingRules:
    """``seed_words`` shared in a row, or all words of a shorter item, start a comparison; marked runs have at
    least ``min_tile`` words and must cover ``min_coverage`` of the item.
    Benchmarks are searched in blocks of about ``block_chars`` characters."""

    seed_words: int = 5
    min_tile: int = 3
    min_coverage: float = 0.8
    block_chars: int = 8_000_000


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words without ASCII punctuation.

    Hashes agree within one Python process only.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` words, by doubling the window."""
    if len(words) < length:
        return words[:0]
    hashes, width, factor = words, 1, np.array([_BASE])
    for bit in bin(length)[3:]:
        hashes = hashes[:-width] * factor + hashes[width:] if width < len(hashes) else hashes[:0]
        width, factor = 2 * width, factor * factor
        if bit == "1":
            hashes = hashes[:-1] * _BASE + words[width:]
            width, factor = width + 1, factor * _BASE
    return hashes


def _common_window(doc: np.ndarray, item: np.ndarray, length: int) -> tuple[int, int] | None:
    """The first window of ``item`` that ``doc`` also has, with its first place there."""
    in_doc, in_item = window_hashes(doc, length), window_hashes(item, length)
    for at in np.flatnonzero(np.isin(in_item, in_doc))[:1].tolist():
        return int((in_doc == in_item[at]).argmax()), at
    return None


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Marked runs as (place in the document, place in the item, words), longest first."""
    doc, item, tiles = doc.copy(), item.copy(), []
    limit = len(item)
    while limit >= min_tile:
        found, low, high = _common_window(doc, item, min_tile), min_tile, limit
        if not found:
            break
        while low < high:  # a common run of n words holds one of n - 1
            middle = (low + high + 1) // 2
            longer = _common_window(doc, item, middle)
            found, low, high = (longer, middle, high) if longer else (found, low, middle - 1)
        tiles.append((*found, low))
        limit = low
        # Marked words get values of their own and match nothing any more.
        doc[found[0]:found[0] + low] = 2 * len(tiles)
        item[found[1]:found[1] + low] = 2 * len(tiles) + 1
    return tiles


class SeedIndex:
    """Benchmark items by the runs of words that they contain."""

    def __init__(self, texts: list[str | None], rules: TilingRules) -> None:
        self.rules = rules
        self.items = [word_hashes(t) for t in texts]
        lengths = np.array([min(len(item), rules.seed_words) for item in self.items], int)
        #: For each length of seeds, the seeds' hashes in order, their items, and a first sieve.
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            members = np.flatnonzero(lengths == length)
            seeds = [window_hashes(self.items[i], length) for i in members]
            hashes, owners = np.concatenate(seeds), np.repeat(members, [len(s) for s in seeds])
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            self.seeds[length] = hashes[order], owners[order], maybe

    def _sharing(self, doc: np.ndarray) -> list[int]:
        """Items that share a seed with ``doc``."""
        found = []
        for length, (hashes, owners, maybe) in self.seeds.items():
            seeds = window_hashes(doc, length)
            seeds = np.unique(seeds[maybe[seeds >> np.uint64(44)]])
            left, right = np.searchsorted(hashes, seeds, "left"), np.searchsorted(hashes, seeds, "right")
            found += [owners[a:b] for a, b in zip(left.tolist(), right.tolist()) if a < b]
        return np.unique(np.concatenate(found)).tolist() if found else []

    def matches(self, text: str | None) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
        """Items held by ``text``: position, coverage and marked runs."""
        doc = word_hashes(text)
        for at in self._sharing(doc):
            item = self.items[at]
            tiles = tile(doc, item, min(self.rules.min_tile, len(item)))
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= self.rules.min_coverage:
                yield at, coverage, tiles


def _blocks(benchmark: DataFrame, rules: TilingRules, item_key: str, item_text: str) -> Iterator[pd.DataFrame]:
    """The benchmark in blocks that fit a task's memory, whatever its size."""
    items = benchmark.select(benchmark[item_key].alias("item"), benchmark[item_text].alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // rules.block_chars + 1
    for block in range(n):
        found = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).toPandas()
        yield found.sort_values(["item", "text"], ignore_index=True)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules(),
                            key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                            item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: both keys,
    ``coverage`` of the item and the number of marked runs.

    Items of fewer than ``seed_words`` words match where all their words stand in a
    row; leave items of a word or two out of ``benchmark`` if chance hits do harm.
    Items without words and null texts match nothing.  Repeated documents are
    reported each, repeated items too.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kinds = source.schema["key"].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, coverage double, n_tiles int"

    def search(items: pd.DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(items["text"].tolist(), rules)
            names = pa.Array.from_pandas(items["item"])
            for batch in batches:
                found = [(row, at, coverage, len(tiles)) for row, t in enumerate(batch.column(1).to_pylist())
                         for at, coverage, tiles in index.matches(t)]
                rows, at, coverage, n_tiles = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), names.take(pa.array(at, pa.int64())),
                     pa.array(coverage, pa.float64()), pa.array(n_tiles, pa.int32())],
                    names=["key", "item", "coverage", "n_tiles"])

        return source.mapInArrow(run, schema)

    found = None
    for items in _blocks(benchmark, rules, item_key, item_text):
        found = search(items) if found is None else found.unionByName(search(items))
    return found.withColumnsRenamed({"key": key, "item": item_key})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules(),
                      text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    position = docs.columns.index(text)
    for items in _blocks(benchmark, rules, item_key, item_text):
        def run(batches: Iterator[pa.RecordBatch], texts: list[str] = items["text"].tolist()) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(texts, rules)
            for batch in batches:
                clean = [next(index.matches(t), None) is None for t in batch.column(position).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
