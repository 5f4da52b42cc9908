"""Finding secrets in text: known shapes and high-entropy strings.

Three patterns find assignments, access key ids and long hexadecimal runs.
Strings that match no pattern are scanned by a window that slides one
character at a time; its Shannon entropy is kept up to date from the counts
of the characters that enter and leave.  Each character class has its own
limit, and an allow list suppresses strings that only look random.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the window entropy in bits from which they count as random."""

    name: str
    pattern: str
    window: int
    min_entropy: float


#: The stricter alphabet comes first; a string belongs to the first class that matches it whole.
CLASSES = (
    CharacterClass("random_hex", r"[0-9A-Fa-f]+", 20, 3.0),
    CharacterClass("random_text", r"[A-Za-z0-9+/_=-]+", 20, 3.7),
)

#: Words written together: capitals stand first or in rows, not scattered as in random letters.
_WORDS = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++"

#: Shapes that look random but are not secret: UUIDs, plain numbers, plain words, and file or URL paths of words.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9+/_=-]+",
    rf"[+/_=-]*+(?:(?:{_WORDS}|[A-Za-z](?![A-Za-z]))[+/_=-]*+)++",
    rf"/?(?:{_WORDS}|[0-9]+)(?:[/_-](?:{_WORDS}|[0-9]+))+/?",
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def random_stretches(value: str, window: int, min_entropy: float) -> list[tuple[int, int]]:
    """Merged windows of ``value`` whose character entropy reaches ``min_entropy``.

    H = log2(w) - sum(c log2 c) / w over the character counts c of a window of
    w characters, so moving the window changes two terms of the sum.
    """
    if len(value) < window:
        return []
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts = Counter(value[:window])
    total = sum(weight[c] for c in counts.values())
    limit = (math.log2(window) - min_entropy) * window + 1e-9
    found: list[tuple[int, int]] = []
    for start in range(len(value) - window + 1):
        if start:
            out, new = value[start - 1], value[start + window - 1]
            total += weight[counts[out] - 1] - weight[counts[out]]
            counts[out] -= 1
            total += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
        if total <= limit:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], start + window)
            else:
                found.append((start, start + window))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three known shapes, leftmost and non-overlapping within each."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def entropy_spans(text: str, known: Sequence[Span], classes: Sequence[CharacterClass],
                  allowed: re.Pattern) -> list[Span]:
    """Random-looking stretches that none of the known spans, sorted by start, already covers."""
    spans: list[Span] = []
    starts, reach = [s for _, s, _ in known], list(accumulate((e for _, _, e in known), max))
    for m in _CANDIDATE.finditer(text):
        value, at = m[0], m.start()
        if allowed.fullmatch(value):
            continue
        kind = next((c for c in classes if re.fullmatch(c.pattern, value)), None)
        if kind is None:
            continue
        for a, b in random_stretches(value, kind.window, kind.min_entropy):
            before = bisect_right(starts, at + a)
            if not before or reach[before - 1] < at + b:
                spans.append((kind.name, at + a, at + b))
    return spans


def scan(text: str | None, classes: Sequence[CharacterClass], allowed: re.Pattern) -> tuple[list[Span], list[Span]]:
    """Known spans, and all spans by start; offsets count code points."""
    if not text:
        return [], []
    known = pattern_spans(text)
    order = {k: i for i, k in enumerate((*BASE_KINDS, *(c.name for c in classes)))}
    more = entropy_spans(text, known, classes, allowed)
    return known, sorted(known + more, key=lambda s: (s[1], order[s[0]], s[2]))


def join_spans(spans: Sequence[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 classes: Sequence[CharacterClass] = CLASSES, allow: Sequence[str] = ALLOWED) -> DataFrame:
    """One row per input row with the secrets of its whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known shapes;
    ``base_sha256`` is the digest of their spans; ``spans`` lists every span
    as ``kind:start:end``.  Null and empty texts have no spans (an empty list
    has an empty digest input); repeated rows are scanned each on their own.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = (f"key {source.schema['key'].dataType.simpleString()}, n_assign long, n_access long, "
              "n_hex long, base_sha256 string, spans string")
    allowed_text = "|".join(f"(?:{a})" for a in allow) or r"(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(allowed_text)
        for batch in batches:
            counts: dict[str, list[int]] = {k: [] for k in BASE_KINDS}
            digests, spans = [], []
            for value in batch.column(1).to_pylist():
                known, found = scan(value, classes, allowed)
                for kind in BASE_KINDS:
                    counts[kind].append(sum(s[0] == kind for s in known))
                digests.append(hashlib.sha256(join_spans(known).encode()).hexdigest())
                spans.append(join_spans(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[k], pa.int64()) for k in BASE_KINDS),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["key", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
