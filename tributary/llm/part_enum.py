"""PartEnum signatures: sets that are similar enough share one.

Two sets A and B with Jaccard similarity of at least ``t`` differ in at most
(1 - t) / (1 + t) * (|A| + |B|) elements.  A hash deals the domain into groups
of partitions, more groups than so many differences can spoil, and a
signature is the content of some partitions of one group.  Sets are compared
within bands of equal size; a set near the top of its band also signs for the
next one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BAND_RATIO = 1.6
#: From so many differences on, enough groups stay untouched that one of them always has content.
_MANY = 40
_LEVELS = 4


@dataclass(frozen=True)
class Scheme:
    """``groups`` of ``parts`` partitions; every choice of ``picked`` of them gives a signature."""

    groups: int
    parts: int
    picked: int
    levels: int

    @property
    def choices(self) -> np.ndarray:
        """Parts x choices: which partitions belong to which choice."""
        chosen = list(combinations(range(self.parts), self.picked))
        table = np.zeros((self.parts, len(chosen)), np.uint64)
        for i, parts in enumerate(chosen):
            table[list(parts), i] = 1
        return table


def scheme_for(differences: int) -> Scheme:
    """Partitions such that sets with so many differences share a signature.

    With more groups than ``differences // (spoiled + 1)``, one group holds at
    most ``spoiled`` differences, and some choice of its partitions none.
    """
    if differences <= 5:
        return Scheme(1, differences + 3, 3, _LEVELS)
    if differences < _MANY:
        return Scheme(differences // 3 + 1, 5, 3, _LEVELS)
    return Scheme(differences // 2 + 1, 2, 1, 1)


@lru_cache(maxsize=None)
def band_edges(percent: int) -> np.ndarray:
    """Smallest set size of each band."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND_RATIO)))
    return np.array(edges)


@lru_cache(maxsize=None)
def band_scheme(band: int, percent: int) -> tuple[Scheme, np.ndarray]:
    largest = int(band_edges(percent)[band + 1]) - 1
    scheme = scheme_for(2 * largest * (100 - percent) // (100 + percent))
    return scheme, scheme.choices


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of distinct 64-bit hashes for a similarity of ``percent`` %.

    A signature without content would bring strangers together.  A small set
    that has one signs again under another hash instead; two similar sets
    that share only empty signatures then both do.  Large sets leave theirs out.
    """
    size = len(elements)
    edges = band_edges(percent)
    band = int(np.searchsorted(edges, size, "right")) - 1
    bands = [band] if size * 100 < int(edges[band + 1]) * percent else [band, band + 1]
    found = []
    for at in bands:
        scheme, choices = band_scheme(at, percent)
        n = scheme.groups * scheme.parts
        for level in range(scheme.levels):
            mixed = _scramble(elements + np.array([level + 1], np.uint64) * _ODD)
            part = ((mixed >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = np.searchsorted(part[order], np.arange(n + 1))
            sums = np.append(np.uint64(0), np.cumsum(mixed[order] * _ODD))
            content = (sums[starts[1:]] - sums[starts[:-1]]).reshape(scheme.groups, scheme.parts)
            signed = content @ choices
            filled = signed != 0
            names = np.arange(signed.size, dtype=np.uint64).reshape(signed.shape) + np.uint64((at * _LEVELS + level) << 32)
            values = _scramble(_scramble(signed) + names * _ODD)
            last = level == scheme.levels - 1 and scheme.levels > 1
            found.append(values.ravel() if last else values[filled])
            if filled.all():
                break
    return np.concatenate(found)
