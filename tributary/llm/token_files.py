"""Token ids of documents in binary shards with constant-time keyed access.

A data set is a folder of shards in ascending key order.  ``shard-N.ids``
holds nothing but little-endian ids, document after document, each closed by
the end id.  ``shard-N.idx`` maps keys to places in it:

    header        5 x int64: documents, indexed keys, null keys, bytes per id, ids
    displacements int64 per bucket of the minimal perfect hash
    slots         24 bytes per indexed key: fingerprint, ids, offset
    records       16 bytes per document in order: key, ids

``manifest.json`` lists the shards with their key ranges and first positions.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tributary.llm import memory, perfect_hash

SLOT = np.dtype([("fingerprint", "<u4"), ("n_ids", "<u4"), ("offset", "<i8"), ("copies", "<i8")])
RECORD = np.dtype([("key", "<i8"), ("n_ids", "<i8")])
_HEADER = 5 * 8
_CACHED_WORDS = 1_000_000
_ENCODED_AT_ONCE = 10_000
_CLOSING_MARKS = re.compile(rb"([A-Za-z0-9])([.,;:!?%&$#*]+)(?=[\x20\x09-\x0D]|$)")
_CHUNK_CHARS = 4_000_000
_READ_BYTES = 8 << 20


@dataclass(frozen=True)
class Shard:
    """One shard of a data set; the keys are None if it holds none."""

    number: int
    n_docs: int
    n_ids: int
    first_key: int | None
    last_key: int | None
    start: int = 0


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that never let a token span white space.  Words that
    differ only in A-Z case or in closing punctuation share their parts if the
    tokenizer treats them so.  When the memory of encoded words would exceed
    ``_CACHED_WORDS``, only those of the texts at hand stay in it.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        same = lambda a, b: self._ids(a) == self._ids(b)
        self.folds_case = same("QUARTZ Jumpy", "quartz jumpy")
        self.cuts_marks = same("quartz., b9!", "quartz ., b9 !")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, text: str | None) -> list[bytes]:
        data = (text or "").encode("utf-8", "surrogatepass")
        if b"<|" in data:  # a special token counts only as it is spelled
            return data.split()
        if self.cuts_marks:
            data = _CLOSING_MARKS.sub(rb"\1 \2", data)
        return (data.lower() if self.folds_case else data).split()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian bytes; none for null."""
        start = 0
        while start < len(texts):
            words, chars, end = [], 0, start
            while end < len(texts) and (end == start or chars < _CHUNK_CHARS):
                words.append(self._split(texts[end]))
                chars += len(texts[end] or "")
                end += 1
            distinct = set().union(*words)
            new = list(distinct.difference(self.known))
            if len(self.known) + len(new) > _CACHED_WORDS:
                self.known = {w: self.known[w] for w in distinct.intersection(self.known)}
            for at in range(0, len(new), _ENCODED_AT_ONCE):
                part = new[at:at + _ENCODED_AT_ONCE]
                spelled = [w.decode("utf-8", "surrogatepass") for w in part]
                for word, got in zip(part, self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)):
                    self.known[word] = np.array(got.ids, self.kind).tobytes()
            for own in words:
                yield b"".join(map(self.known.__getitem__, own))
            start = end


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, shared by its tasks until it idles."""
    return WordEncoder(tokenizer_file)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _index_bytes(keys: np.ndarray, n_ids: np.ndarray, n_null: int, width: int) -> bytes:
    """The index file of one shard; null keys come first and are not indexed."""
    offsets = np.cumsum(n_ids) - n_ids
    own, first, copies = np.unique(keys[n_null:], return_index=True, return_counts=True)
    first += n_null
    displacements = perfect_hash.build(own)
    hashes = perfect_hash.hash_keys(own)
    at = perfect_hash.lookup(hashes, displacements[hashes % np.uint64(len(displacements))], len(own)) if len(own) else first
    slots = np.zeros(len(own), SLOT)
    slots["fingerprint"][at] = perfect_hash.fingerprints(hashes)
    slots["n_ids"][at], slots["offset"][at], slots["copies"][at] = n_ids[first], offsets[first], copies
    records = np.zeros(len(keys), RECORD)
    records["key"], records["n_ids"] = keys, n_ids
    header = np.array([len(keys), len(own), n_null, width, n_ids.sum()], "<i8")
    return b"".join(x.tobytes() for x in (header, displacements.astype("<i8"), slots, records))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> list[Shard]:
    """Encodes the whole text of every row and writes the data set to the new folder ``path``.

    Keys are integers.  Rows with equal keys are stored one after the other,
    ordered by text, and the index leads to the first; rows with a null key
    come first and are reached by reading the shard only.  A null or empty
    text is the end id alone.  A task writes its shard under a name of its own
    and renames it when complete, so a repeated task changes nothing.
    """
    rows = (docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory.keep(word_encoder.cache_clear)
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.kind).tobytes()
        task = TaskContext.get()
        number = task.partitionId()
        system, folder = _open(path)
        system.create_dir(folder, recursive=True)
        name = f"{folder}/shard-{number:05d}"
        attempt = f"{name}.attempt-{task.taskAttemptId()}"
        keys, n_ids, n_null = [], [], 0
        with system.open_output_stream(f"{attempt}.ids") as out:
            for batch in batches:
                n_null += batch.column(0).null_count
                keys.append(batch.column(0).fill_null(0).to_numpy())
                for ids in encoder.encode(batch.column(1).to_pylist()):
                    out.write(ids + end)
                    n_ids.append(len(ids) // encoder.kind.itemsize + 1)
        own = np.concatenate(keys) if keys else np.empty(0, np.int64)
        with system.open_output_stream(f"{attempt}.idx") as out:
            out.write(_index_bytes(own, np.array(n_ids, np.int64), n_null, encoder.kind.itemsize))
        for ending in ("ids", "idx"):
            system.move(f"{attempt}.{ending}", f"{name}.{ending}")
        memory.clear_when_idle(word_encoder.cache_clear)
        known = own[n_null:]
        ends = (int(known[0]), int(known[-1])) if len(known) else (None, None)
        yield pa.RecordBatch.from_pylist(
            [{"number": number, "n_docs": len(own), "n_ids": sum(n_ids), "first_key": ends[0], "last_key": ends[1]}],
            schema=pa.schema([(c, pa.int64()) for c in ("number", "n_docs", "n_ids", "first_key", "last_key")]))

    got = rows.mapInArrow(write, "number long, n_docs long, n_ids long, first_key long, last_key long").collect()
    shards, start = [], 0
    for row in sorted(got, key=lambda r: r["number"]):
        shards.append(Shard(**row.asDict(), start=start))
        start += row["n_ids"]
    system, folder = _open(path)
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(f"{folder}/manifest.json") as out:
        out.write(json.dumps([asdict(s) for s in shards]).encode())
    return shards


def read_manifest(path: str) -> list[Shard]:
    system, folder = _open(path)
    with system.open_input_stream(f"{folder}/manifest.json") as file:
        return [Shard(**s) for s in json.loads(file.read())]


class ShardReader:
    """Keyed and sequential reads of one shard, opening its two files once."""

    def __init__(self, path: str, number: int) -> None:
        system, folder = _open(path)
        name = f"{folder}/shard-{number:05d}"
        self.ids, self.index = system.open_input_file(f"{name}.ids"), system.open_input_file(f"{name}.idx")
        self.n_docs, self.n_keys, self.n_null, self.width, self.n_ids = np.frombuffer(
            self.index.read_at(_HEADER, 0), "<i8").tolist()
        self.slots_at = _HEADER + 8 * perfect_hash.bucket_count(self.n_keys)
        self.records_at = self.slots_at + SLOT.itemsize * self.n_keys

    def _widen(self, raw: bytes) -> bytes:
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4").tobytes()

    def get(self, key: int) -> bytes | None:
        """The ids of a document as little-endian 32-bit integers, or None: three small reads."""
        if not self.n_keys:
            return None
        hashed = perfect_hash.hash_keys(np.array([key]))
        bucket = int(hashed[0] % np.uint64(perfect_hash.bucket_count(self.n_keys)))
        displacement = np.frombuffer(self.index.read_at(8, _HEADER + 8 * bucket), "<i8")
        at = int(perfect_hash.lookup(hashed, displacement, self.n_keys)[0])
        slot = np.frombuffer(self.index.read_at(SLOT.itemsize, self.slots_at + SLOT.itemsize * at), SLOT)[0]
        if slot["fingerprint"] != perfect_hash.fingerprints(hashed)[0]:
            return None
        return self._widen(self.ids.read_at(int(slot["n_ids"]) * self.width, int(slot["offset"]) * self.width))

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Keys, offsets, lengths and ids of all documents in order, some megabytes at a time.

        Each key's place comes from the hash index, so reading the shard also
        proves the index; equal keys follow the first of them.
        """
        records = np.frombuffer(self.index.read_at(RECORD.itemsize * self.n_docs, self.records_at), RECORD)
        keys, n_ids = records["key"], records["n_ids"]
        offsets = np.cumsum(n_ids) - n_ids
        first = np.flatnonzero(np.diff(keys[self.n_null:], prepend=keys[self.n_null:][:1] - 1)) + self.n_null
        if len(first):
            table = np.frombuffer(self.index.read_at(self.slots_at - _HEADER, _HEADER), "<i8")
            slots = np.frombuffer(self.index.read_at(SLOT.itemsize * self.n_keys, self.slots_at), SLOT)
            hashes = perfect_hash.hash_keys(keys[first])
            found = slots[perfect_hash.lookup(hashes, table[hashes % np.uint64(len(table))], self.n_keys)]
            if (found["fingerprint"] != perfect_hash.fingerprints(hashes)).any() or (found["offset"] != offsets[first]).any():
                raise ValueError("the index does not lead to the documents of its shard")
        start = 0
        while start < self.n_docs:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _READ_BYTES // 4)))
            size = int(n_ids[start:end].sum())
            raw = self._widen(self.ids.read_at(size * self.width, int(offsets[start]) * self.width))
            cuts = 4 * (np.append(offsets[start:end], offsets[start] + size) - offsets[start])
            yield (np.ma.array(keys[start:end], mask=np.arange(start, end) < self.n_null), offsets[start:end],
                   n_ids[start:end], [raw[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())])
            start = end


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a data set: key, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    starts = {s.number: s.start for s in read_manifest(path)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                for keys, offsets, n_ids, ids in ShardReader(path, number).documents():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.data, pa.int64(), mask=np.ma.getmaskarray(keys)), pa.array(offsets + starts[number], pa.int64()),
                         pa.array(n_ids, pa.int64()), pa.array(ids, pa.binary())], names=["key", "start", "n_tokens", "ids"])

    numbers = spark.range(0, len(starts), 1, numPartitions=max(1, len(starts)))
    return (numbers.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key))


def find_tokens(path: str, key: int) -> bytes | None:
    """The ids of one document by key, read straight from the files; None if absent."""
    for shard in read_manifest(path):
        if shard.first_key is not None and shard.first_key <= key <= shard.last_key:
            return ShardReader(path, shard.number).get(key)
    return None

