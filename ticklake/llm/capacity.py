"""Best-fit search over remaining capacities."""

from __future__ import annotations

from collections import defaultdict


class CapacityTree:
    """A multiset of remaining capacities, kept as a segment tree over 0..capacity.

    Each node counts the stored values below it, and only nodes above stored
    values exist, so memory follows the number of open bins and every call
    takes as many steps as the capacity has bits.
    """

    def __init__(self, capacity: int):
        self._leaf = 1 << max(1, int(capacity).bit_length())
        self._below: dict[int, int] = defaultdict(int)

    def add(self, value: int, by: int = 1) -> None:
        """Store ``value`` once more (``by=-1``: once less)."""
        node = self._leaf + value
        while node:
            self._below[node] += by
            if not self._below[node]:
                del self._below[node]
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The smallest stored value that is at least ``need``."""
        below, node = self._below, self._leaf + need
        if node >= 2 * self._leaf:
            return None
        if node not in below:
            while node > 1 and (node & 1 or node + 1 not in below):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaf:
                node = 2 * node if 2 * node in below else 2 * node + 1
        return node - self._leaf
