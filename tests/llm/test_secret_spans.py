"""Random stretches are told from known spans exactly. The strings are made up for the test."""

from __future__ import annotations

import re

from tributary.llm.secret_scan import CharacterClass, entropy_spans

RANDOM = CharacterClass("random", "[a-z0-9]+", 10, 2.5)


def test_stretches_inside_any_earlier_span_are_known():
    text = "a1b2c3d4e5f6g7h8i9j0k1 l2m3n4o5p6q7r8s9t0u1v2 w3x4y5z6a7b8c9d0e1f2g3"  # 22 characters each
    free = entropy_spans(text, [], [RANDOM], re.compile("x"))
    assert [s for _, s, _ in free] == [0, 23, 46]
    for known in ([("long", 0, 45), ("short", 3, 5)], [("short", 0, 2), ("long", 0, 45), ("short", 24, 26)]):
        assert entropy_spans(text, known, [RANDOM], re.compile("x")) == free[2:]
