"""Bounded-memory memoization for frequently used keys."""

from collections.abc import Callable, Hashable
from typing import Any

MEMO_ENTRIES = 400_000
# Longer pieces of text rarely repeat, so they are not worth caching.
MAX_CACHED_PIECE_LENGTH = 64


class BoundedCache(dict):
    """A dict that computes missing values, caches them if ``should_cache`` allows, and clears itself when full."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        should_cache: Callable[[Any], bool] | None = None,
    ):
        super().__init__()
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if self._worth_keeping is None or self._worth_keeping(key):
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
