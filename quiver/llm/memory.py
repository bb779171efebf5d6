"""A bounded memory of results for values that come back often."""

from __future__ import annotations

LIMIT = 500_000


class Memory(dict):
    """Results of ``compute`` by argument.

    When full it moves aside and starts anew; entries still in use move back,
    so at most twice ``limit`` are held and frequent ones are never lost.
    """

    def __init__(self, compute, limit: int = LIMIT):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value
