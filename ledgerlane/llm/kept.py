"""Results by key, kept within a bound of memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Kept(dict):
    """What `find` returns for a key, for the `size` to `2 * size` keys asked for last.

    When `size` keys are full, they make room; those still asked for return from the
    older half without being found anew.  Keys of `long` characters or more are rare and
    large, and are found anew each time.
    """

    def __init__(self, find: Callable[[Any], Any], size: int, long: int | None = None):
        self.find, self.size, self.long, self.older = find, size, long, {}

    def __missing__(self, key: Hashable) -> Any:
        if self.long is not None and len(key) >= self.long:
            return self.find(key)
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    def forget(self) -> None:
        self.clear()
        self.older = {}
