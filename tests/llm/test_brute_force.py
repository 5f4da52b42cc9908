"""Benchmark tiling and the secret scan against plain versions on random small texts."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest

from tributary.llm.benchmark_tiling import SeedIndex, TilingRules, find_benchmark_passages
from tributary.llm.secret_scan import find_secrets, random_stretches


def _longest_common_run(doc, item):
    best = (0, 0, 0)
    for i in range(len(doc)):
        for j in range(len(item)):
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                n += 1
            best = max(best, (n, -j, -i))
    return best[0], -best[1], -best[2]


def _coverage(doc, item, seed_words, min_tile):
    """Greedy string tiling by trying every pair of places."""
    doc, item, size, covered = list(doc), list(item), len(item), 0
    if not size or _longest_common_run(doc, item)[0] < min(seed_words, size):
        return 0.0
    while True:
        n, at_item, at_doc = _longest_common_run(doc, item)
        if n < min(min_tile, size):
            return covered / size
        covered += n
        doc[at_doc:at_doc + n] = item[at_item:at_item + n] = [None] * n


@pytest.mark.parametrize("seed", range(4))
def test_tiling_covers_what_plain_tiling_covers(seed):
    rng = random.Random(seed)
    items = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 14))] for _ in range(30)]
    index = SeedIndex([" ".join(i) for i in items], TilingRules())
    for _ in range(30):
        doc = [w for _ in range(4) for w in rng.choice([rng.choice(items), rng.choices("abcdefgh", k=5)])]
        got = {at: coverage for at, coverage, _ in index.matches(" ".join(doc))}
        want = {at: c for at, i in enumerate(items) if (c := _coverage(doc, i, 5, 3)) >= 0.8}
        assert got == pytest.approx(want)


def test_short_items_match_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "we saw a Red, blue sky today"), (2, "red sky and blue"), (3, "blue"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red blue sky"), (2, "sky today"), (3, " ! "), (4, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in find_benchmark_passages(docs, items).collect()) == [(1, 1, 1.0), (1, 2, 1.0)]


def test_stretches_are_the_windows_of_high_entropy():
    rng = random.Random(5)
    for _ in range(200):
        value = "".join(rng.choices("abcdefghijkl"[:rng.randint(2, 12)], k=rng.randint(0, 60)))
        covered = set()
        for start in range(len(value) - 9):
            shares = [c / 10 for c in Counter(value[start:start + 10]).values()]
            if -sum(p * math.log2(p) for p in shares) >= 2.5 - 1e-12:
                covered |= set(range(start, start + 10))
        got = random_stretches(value, 10, 2.5)
        assert {i for a, b in got for i in range(a, b)} == covered
        assert all(b < a for (_, b), (a, _) in zip(got, got[1:]))


def test_secrets_of_letters_only_are_found(spark):
    rng = random.Random(7)
    secrets = ["".join(rng.choices(string.ascii_letters, k=40)) for _ in range(200)]  # made up for the test
    words = ["getTheLongestCommonPrefixLength", "HTTPServerConnectionPool", "usr/share/documents/readme", "state-of-the-art-a-b-words",
             "Donaudampfschifffahrtsgesellschaft", "-" * 40]
    rows = spark.createDataFrame(list(enumerate(words + secrets)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(rows).collect() if r.spans}
    assert not found & set(range(len(words))) and len(found) >= 0.95 * len(secrets)
