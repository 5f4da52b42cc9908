"""Workers drop what they keep between tasks only once they idle."""

from __future__ import annotations

import time

from tributary.llm import memory


def test_cleared_only_when_idle():
    held = {1: "x"}
    memory.clear_when_idle(held.clear, 0.05)
    memory.keep(held.clear)
    time.sleep(0.1)
    assert held
    memory.clear_when_idle(held.clear, 0.05)
    time.sleep(0.2)
    assert not held


def test_tidy_passes_everything_on():
    assert list(memory.tidy(lambda batches: (2 * b for b in batches))(iter([1, 2]))) == [2, 4]
