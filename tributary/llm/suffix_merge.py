"""Merging sorted runs of byte strings without comparing known prefixes again.

A front-coded run stores each string as the length of the prefix that it
shares with the one before, and the rest.  The loser tree keeps, for the head
of every run, how much it shares with the last string put out: of two heads
the one that shares more comes first, and only a tie looks at bytes, from the
known prefix on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: Shared prefix with the string before, the string, and what orders equal strings.
Entry = tuple[int, bytes, tuple]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    a, b = a[known:], b[known:]
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return known + n - (differing.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[bytes, bytes]:
    """Prefix lengths (one byte each, so strings are shorter than 256) and the joined rests."""
    shared = [common_prefix(a, b) for a, b in zip(strings[:-1], strings[1:])]
    return bytes([0, *shared][:len(strings)]), b"".join(s[n:] for s, n in zip(strings, [0, *shared]))


def decode(shared: bytes, rests: bytes, sizes: bytes, tags: Sequence[tuple]) -> Iterator[Entry]:
    at, last = 0, b""
    for known, size, tag in zip(shared, sizes, tags):
        end = at + size - known
        last = last[:known] + rests[at:end]
        at = end
        yield known, last, tag


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """All entries in order; each says how much it shares with the one before."""
    heads = [next(r, None) for r in runs]
    known = [0] * len(heads)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if b < 0 or heads[b] is None:
            return a, b
        if a < 0 or heads[a] is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        (_, x, tag_x), (_, y, tag_y) = heads[a], heads[b]
        if x == y:
            winner, loser, shared = (a, b, len(x)) if tag_x <= tag_y else (b, a, len(x))
        else:
            shared = common_prefix(x, y, known[a])
            winner, loser = (a, b) if x[shared:shared + 1] < y[shared:shared + 1] else (b, a)
        known[loser] = shared
        return winner, loser

    width = 1 << max(0, len(heads) - 1).bit_length()
    losers = [-1] * width
    level = list(range(len(heads))) + [-1] * (width - len(heads))
    while len(level) > 1:
        games = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(games):2 * len(games)] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    best = level[0] if heads else -1
    while best >= 0 and heads[best] is not None:
        _, string, tag = heads[best]
        yield known[best], string, tag
        heads[best] = following = next(runs[best], None)
        known[best] = following[0] if following else 0
        node = (best + width) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
