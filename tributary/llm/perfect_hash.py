"""A minimal perfect hash over integer keys: n keys, n slots, no collisions.

Keys fall into small buckets; each bucket stores the displacement that sends
all of its keys to free slots, largest buckets first.  A bucket of one key
stores its slot itself.  A lookup reads one displacement and one slot.
"""

from __future__ import annotations

import numpy as np

_KEYS_PER_BUCKET = 4
_TRIES = np.arange(64, dtype=np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    """Maps 64-bit values to random-looking ones, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_keys(keys: np.ndarray) -> np.ndarray:
    return _scramble(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """32 bits per key that a slot stores, to tell its key from a stranger."""
    return (_scramble(hashes) >> np.uint64(32)).astype(np.uint32)


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def _slots(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    return (_scramble(hashes ^ (displacement * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(n)).astype(np.int64)


def build(keys: np.ndarray) -> np.ndarray:
    """The displacement of every bucket for distinct ``keys``."""
    n = len(keys)
    hashes = hash_keys(keys)
    bucket = (hashes % np.uint64(bucket_count(n))).astype(np.int64)
    displacements = np.zeros(bucket_count(n), np.int64)
    if not n:
        return displacements
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    sizes = np.diff(starts, append=n)
    free = np.ones(n, bool)
    by_size = np.argsort(-sizes, kind="stable")
    for i in by_size[: int((sizes > 1).sum())]:
        own = hashes[order[starts[i]:starts[i] + sizes[i]]][:, None]
        first = np.uint64(0)
        while True:
            slots = np.sort(_slots(own, _TRIES + first, n), axis=0)
            good = free[slots].all(axis=0) & (slots[1:] != slots[:-1]).all(axis=0)
            if good.any():
                best = int(good.argmax())
                break
            first += np.uint64(len(_TRIES))
        free[slots[:, best]] = False
        displacements[bucket[order[starts[i]]]] = int(first) + best
    single = starts[sizes == 1]
    displacements[bucket[order[single]]] = -1 - np.flatnonzero(free)
    return displacements


def lookup(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key hash, given its bucket's displacement."""
    direct = displacement < 0
    slots = _slots(hashes, np.where(direct, 0, displacement).astype(np.uint64), n)
    return np.where(direct, -1 - displacement, slots)
