"""What Python workers remember between tasks.

A worker serves one operator after another, and each keeps what it knows of words
or texts. ``claim`` empties what the others kept, so a worker holds one operator's
memory at a time.
"""

from __future__ import annotations

from collections.abc import MutableMapping

_kept: list[MutableMapping] = []


def keep(cache: MutableMapping) -> MutableMapping:
    """Registers a cache that lives as long as its worker."""
    _kept.append(cache)
    return cache


def claim(*caches: MutableMapping) -> None:
    """Empties all registered caches but these."""
    for other in _kept:
        if not any(other is c for c in caches):
            other.clear()
