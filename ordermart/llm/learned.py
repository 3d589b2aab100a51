"""What a Python worker keeps from one task to the next.

Spark uses its Python workers again, also for other operators. A worker therefore keeps one thing
that was learned at a time, such as the ids of words, so that what several operators learn does not add up.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_KEPT: dict[tuple[Callable, tuple[Hashable, ...]], object] = {}


def learned(make: Callable[..., T], *arguments: Hashable) -> T:
    """What `make` returns for the arguments: made once, then kept until this worker needs another."""
    key = (make, arguments)
    if key not in _KEPT:
        forget()
        _KEPT[key] = make(*arguments)
    return _KEPT[key]


def forget() -> None:
    """Free what this worker keeps, for an operator that needs the memory itself."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
