"""Minimum-cost flow from token pools to source quotas, with an increasing marginal cost for repeating a pool.

The network is ``supply -> pool -> source -> demand``. Only the supply edges have a cost, which is convex: a pool's
tokens come in increments of ``1 / STEPS_PER_EPOCH`` of its size, each more expensive than the last. A shortest
augmenting path therefore starts with the cheapest increment that can still reach an unmet quota, and the successive
shortest path algorithm reduces to processing the increments in order.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping

STEPS_PER_EPOCH = 16

Route = tuple[Hashable, Hashable]


def route_tokens(
    sizes: Mapping[Hashable, int],
    quotas: Mapping[Hashable, int],
    routes: Iterable[Route],
    max_repeats: int,
) -> dict[Route, int]:
    """Return the token count on each ``(pool, source)`` route in a minimum-cost maximum flow."""
    network = _FlowNetwork(routes, quotas)
    sent = dict.fromkeys(sizes, 0)
    for step in range(1, max_repeats * STEPS_PER_EPOCH + 1):
        for pool, size in sizes.items():
            while (capacity := size * step // STEPS_PER_EPOCH - sent[pool]) and (
                pushed := network.augment(pool, capacity)
            ):
                sent[pool] += pushed
    return network.flow


class _FlowNetwork:
    def __init__(self, routes: Iterable[Route], quotas: Mapping[Hashable, int]):
        self.flow = dict.fromkeys(routes, 0)
        self._unmet = dict(quotas)
        self._sources_of = defaultdict(list)
        self._pools_of = defaultdict(list)
        for pool, source in self.flow:
            self._sources_of[pool].append(source)
            self._pools_of[source].append(pool)
        # Sources with no path to an unmet quota. Unmet quotas only decrease, so these sources stay exhausted.
        self._exhausted = set()

    def augment(self, pool: Hashable, capacity: int) -> int:
        """Push up to ``capacity`` more tokens from ``pool``, rerouting other pools if needed, and return the amount."""
        path = self._path_to_open_quota(pool)
        if not path:
            return 0
        forward_edges = path[::2]
        reverse_edges = path[1::2]
        last_source = path[-1][1]
        amount = min(
            capacity,
            self._unmet[last_source],
            *[self.flow[route] for route in reverse_edges],
        )
        for route in forward_edges:
            self.flow[route] += amount
        for route in reverse_edges:
            self.flow[route] -= amount
        self._unmet[last_source] -= amount
        return amount

    def _path_to_open_quota(self, start: Hashable) -> list[Route]:
        paths = {start: []}
        queue = deque([start])
        visited = set()
        while queue:
            pool = queue.popleft()
            for source in self._sources_of[pool]:
                if self._unmet[source] > 0:
                    return [*paths[pool], (pool, source)]
            for source in self._sources_of[pool]:
                if source in visited or source in self._exhausted:
                    continue
                visited.add(source)
                for next_pool in self._pools_of[source]:
                    if next_pool not in paths and self.flow[next_pool, source]:
                        paths[next_pool] = [
                            *paths[pool],
                            (pool, source),
                            (next_pool, source),
                        ]
                        queue.append(next_pool)
        self._exhausted |= visited
        return []
