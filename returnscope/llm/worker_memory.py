"""What a Python worker remembers between tasks.

Workers are reused for the tasks of later jobs. Each operator keeps one thing
here (looked-up words, a loaded tokenizer), and a worker holds only that of the
operator that it ran last. A worker without a task gives it back after a moment,
so that waiting workers leave their memory to those at work.
"""

from __future__ import annotations

import ctypes
import threading
import time
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import TaskContext

IDLE_SECONDS = 2

_kept: dict[Any, Any] = {}


def remembered(name: Any, make: Callable[[], Any]) -> Any:
    """What was made under ``name``, made anew if another name came between or
    the worker had nothing to do."""
    value = _kept.get(name)
    if value is None:
        _kept.clear()
        value = _kept[name] = make()
        threading.Thread(target=_forget_when_idle, args=(name,), daemon=True).start()
    return value


def _forget_when_idle(name: Any) -> None:
    idle = 0
    while idle < IDLE_SECONDS:
        time.sleep(1)
        if name not in _kept:
            return
        idle = idle + 1 if TaskContext.get() is None else 0
    _kept.pop(name, None)
    pa.default_memory_pool().release_unused()
    # Under glibc, freed memory stays with the process unless it is asked for.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
