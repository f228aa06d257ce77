"""The transportation problem, solved as a minimum-cost flow by successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that allocates all supply at minimum cost.

    `cost[i, j]` is the integer cost of sending one unit from source i to sink j.
    """
    if supply.sum() > capacity.sum():
        raise ValueError(f"a capacity of {capacity.sum()} can't hold {supply.sum()}")
    flow = np.zeros(cost.shape, np.int64)
    excess = supply.copy()
    spare_capacity = capacity.copy()
    while excess.any():
        sources, sinks = _shortest_path(flow, cost, excess > 0, spare_capacity > 0)
        forward = (sources, sinks)
        backward = (sources[:-1], sinks[1:])
        bottleneck = min(excess[sources[-1]], spare_capacity[sinks[0]], *flow[backward])
        flow[forward] += bottleneck
        flow[backward] -= bottleneck
        excess[sources[-1]] -= bottleneck
        spare_capacity[sinks[0]] -= bottleneck

        # Path costs never decrease, so direct edges of the same cost can be used without a search.
        path_cost = cost[forward].sum() - cost[backward].sum()
        for source in np.flatnonzero(
            (excess > 0) & ((cost == path_cost) & (spare_capacity > 0)).any(axis=1)
        ):
            allocated = _allocate_in_order(
                excess[source], np.where(cost[source] == path_cost, spare_capacity, 0)
            )
            flow[source] += allocated
            excess[source] -= allocated.sum()
            spare_capacity -= allocated
    return flow


def _allocate_in_order(amount: int, capacities: np.ndarray) -> np.ndarray:
    """Greedily allocate `amount` across `capacities` in order and return each allocation."""
    return np.diff(np.minimum(np.cumsum(capacities), amount), prepend=0)


def _shortest_path(
    flow: np.ndarray, cost: np.ndarray, has_supply: np.ndarray, has_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and sinks on the minimum-cost augmenting path, in reverse order.

    Runs Bellman-Ford on the residual graph, where reverse edges have negated costs.
    """
    source_dist = np.where(has_supply, 0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_parent = np.full(len(source_dist), -1)
    sink_parent = np.full(len(sink_dist), -1)
    reverse_cost = np.where(flow > 0, -cost, np.inf).T

    def relax(candidates: np.ndarray, distance: np.ndarray, parent: np.ndarray) -> bool:
        improved = candidates.min(axis=0) < distance
        distance[improved] = candidates.min(axis=0)[improved]
        parent[improved] = candidates.argmin(axis=0)[improved]
        return improved.any()

    while relax(source_dist[:, None] + cost, sink_dist, sink_parent):
        relax(sink_dist[:, None] + reverse_cost, source_dist, source_parent)

    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(sink_parent[sink])
        sink = source_parent[sources[-1]]
    return np.array(sources), np.array(sinks)
