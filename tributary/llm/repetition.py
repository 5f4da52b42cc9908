"""Quality rules on how much of a text repeats itself.

Words become 64-bit hashes; a rolling hash per n-gram length marks the n-grams
that occurred earlier in the same text, and the characters inside
them are summed.  A text whose duplicated n-grams or lines hold too many of
its characters is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.words import split_words

SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict.

    ``ngram_chars`` gives, per n-gram length, the largest share of word
    characters that may lie inside n-grams seen earlier in the text.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    max_dup_line_share: float = 0.30
    max_dup_line_chars: float = 0.20


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words inside the n-word windows that begin at ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1  # starts are distinct, so plain indexing adds once each
    return np.cumsum(edges[:-1]) > 0


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of windows found twice or more, and of those seen earlier in the text."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return order[:0], order[:0]
    after = np.append(False, same)
    return order[after | np.append(same, False)], order[after]


def measure(text: str | None, rules: RepetitionRules) -> tuple[int, int, int, int, int, bool, bool]:
    """The five counts, whether the base rules fail, and the verdict.

    A null or blank text has no words and fails.  The whole text is read.
    """
    words = split_words(text)
    n = len(words)
    if not n:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, True, False
    word_chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))

    seen: set[str] = set()
    n_lines = dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if not line.strip(" \t\n\r\x0b\x0c"):
            continue
        n_lines += 1
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(line)
        seen.add(line)

    values = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeat_words, ngram_shares, chars = 0, {}, None
    hashes, width = values, 1
    for length in (3, *sorted(k for k in rules.ngram_chars if k >= 3)):
        if length > n:
            break
        while width < length:  # roll: append the next word to every window
            hashes = hashes[:-1] * _BASE + values[width:]
            width += 1
        inside, later = _repeats(hashes)
        if not len(later):
            break  # a longer window can only repeat where a shorter one does
        if not repeat_words:
            repeat_words = int(_covered(inside, 3, n).sum())
        if length in rules.ngram_chars:
            if chars is None:
                chars = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in words), np.int64, n)
            ngram_shares[length] = int(chars[_covered(later, length, n)].sum()) / word_chars

    base_failed = n < rules.min_words or 100 * repeat_words > rules.max_repeat_word_percent * n
    kept = not (
        base_failed
        or any(share > rules.ngram_chars[k] for k, share in ngram_shares.items())
        or dup_lines > rules.max_dup_line_share * n_lines
        or dup_line_chars > rules.max_dup_line_chars * len(text)
    )
    return n, word_chars, sum(map(text.count, SYMBOLS)), dup_lines, repeat_words, base_failed, kept


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(),
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, the counts, ``base_failed`` and ``kept``.

    Null and blank texts have zero counts and are not kept; repeated rows are
    measured each on their own; other columns are ignored.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, " + ", ".join(
        f"{c} long" for c in _STATS) + ", base_failed boolean, kept boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t, rules) for t in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["key", *_STATS, "base_failed", "kept"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules(),
                      text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes the rules."""
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(t, rules)[-1] for t in batch.column(position).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
