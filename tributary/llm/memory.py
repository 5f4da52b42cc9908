"""Giving memory back between tasks.

Spark keeps Python workers alive for the next task, and what an idle one still
holds counts against its executor.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from threading import Timer

import pyarrow as pa

_timers: dict[Callable, Timer] = {}


def give_back() -> None:
    """Returns freed memory to the system instead of keeping it for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function that gives its memory back when it has run through."""
    @wraps(run)
    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        give_back()

    return tidied


def keep(clear: Callable[[], object]) -> None:
    """Calls off a planned ``clear``; for the start of a task that needs what it would clear."""
    if timer := _timers.pop(clear, None):
        timer.cancel()


def clear_when_idle(clear: Callable[[], object], seconds: float = 30) -> None:
    """Calls ``clear`` unless :func:`keep` is called within ``seconds``."""
    def run() -> None:
        clear()
        give_back()

    keep(clear)
    timer = _timers[clear] = Timer(seconds, run)
    timer.daemon = True
    timer.start()
