"""State that a Python worker process keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

_HOME = "stratum_worker_state"


def per_process(key: Hashable, build: Callable[[], Any]) -> Any:
    """``build()``, made once per Python process and key, then reused.

    Functions shipped with their code get new module globals in every task, so
    a lookup table kept in a module variable would be built again each time.
    A module of its own in ``sys.modules`` outlives the task.
    """
    home = sys.modules.setdefault(_HOME, types.ModuleType(_HOME))
    found = vars(home).setdefault("values", {})
    if key not in found:
        found[key] = build()
    return found[key]
