"""Bin packing from a histogram of lengths, using the configuration linear program.

A configuration is a multiset of lengths that fits in one bin. The LP (Gilmore and Gomory, 1961)
minimises the fractional number of bins needed to cover the demand for every length. Runtime
depends on the bin capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_BLOCK = 64
_STEP = 0.5
_DECAY = 0.005
_PRICING_SLACK = 0.02
_LENGTH_POWER = 1.01


def solve_unbounded_knapsack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for every capacity, the optimal value and one item length from that solution.

    `values[n]` is the value of an item of length n. The returned length is 0 if no item with
    positive value fits. Capacities are solved in blocks: each solution combines a small solved
    subproblem, one item that takes the remaining capacity below the block, and the known optimum
    for that remainder.
    """
    size = len(values)
    lengths = np.flatnonzero(values)
    padded = np.full(2 * size, -np.inf)
    best = padded[size:]
    choices = np.zeros(size, np.int64)
    start = lengths.min(initial=size)
    best[:start] = 0
    while start < size:
        width = min(start, _BLOCK, size - start)
        feasible = lengths[lengths < start + width]
        offsets = np.arange(width)
        with_item = sliding_window_view(padded, width)[size + start - feasible]
        with_item += values[feasible, None]
        residual = offsets[:, None] - offsets
        candidates = with_item.max(axis=0) + np.where(
            residual >= 0, best[residual], -np.inf
        )
        splits, inverse = np.unique(candidates.argmax(axis=1), return_inverse=True)
        best[start : start + width] = candidates.max(axis=1)
        choices[start : start + width] = feasible[with_item[:, splits].argmax(axis=0)][
            inverse
        ]
        start += width
    return best, choices


def _to_configuration(counts: dict[int, int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _compute_fractional_cover(
    demand: np.ndarray, prices: np.ndarray
) -> Counter[Configuration]:
    """Compute a fractional cover of the demand, using `prices` as the initial weights.

    Each iteration builds one knapsack table, which gives the best configuration containing each
    length. Configurations that are still near-optimal are incremented in turn, each until it covers
    one step of the demand for one of its lengths. A length's weight decays exponentially with each
    step and drops to 0 once its demand is covered.
    """
    capacity = len(demand) - 1
    target = demand.tolist()
    unmet = demand.astype(np.float64).tolist()
    weights = prices.tolist()
    bins: Counter[Configuration] = Counter()
    while any(weights):
        values = np.array(weights)
        best, choices = solve_unbounded_knapsack(values)
        min_value = best[capacity] * (1 - _PRICING_SLACK)
        seed_lengths = np.flatnonzero((values > 0) & (values + best[::-1] >= min_value))
        choices = choices.tolist()
        for length in seed_lengths[::-1].tolist():
            counts, free_space, value = {}, capacity, 0.0
            while weights[length]:
                counts[length] = counts.get(length, 0) + 1
                free_space = free_space - length
                value = value + weights[length]
                length = choices[free_space]
            if length or value < min_value:
                continue
            amount = min(
                min(unmet[n], max(_STEP * target[n], 1)) / k for n, k in counts.items()
            )
            bins[_to_configuration(counts)] += amount
            for n, k in counts.items():
                unmet[n] -= amount * k
                weights[n] *= math.exp(-_DECAY * amount * k / target[n])
                weights[n] *= unmet[n] > 1e-9 * target[n]
    return bins


def solve_fractional(
    demand: np.ndarray, gap: float = 1e-3, max_passes: int = 20
) -> Counter[Configuration]:
    """Return fractional bin counts per configuration that cover `demand[n]` items of length n.

    Runs multiple passes of the multiplicative-weights method for covering (Young, 2001). After each
    pass, a length's price is scaled by how poorly its bins were filled, so hard-to-place lengths
    get priority in the next pass. Any price vector gives a lower bound (Farley, 1990), and the
    solver stops once the best cover is within `gap`, or one bin, of such a bound.
    """
    lengths = np.arange(len(demand))
    # Start long items at a slightly higher price per token, so short ones are left to fill gaps.
    prices = np.where(demand > 0, (lengths / lengths[-1]) ** _LENGTH_POWER, 0)
    bound = demand @ (lengths / lengths[-1])
    covers = []
    while True:
        covers.append(_compute_fractional_cover(demand, prices))
        best_cover = min(covers, key=Counter.total)
        if (
            best_cover.total() <= max(bound * (1 + gap), bound + 1)
            or len(covers) == max_passes
        ):
            return best_cover
        cost_ratios = np.zeros(len(demand))
        for configuration, amount in covers[-1].items():
            value = sum(prices[n] * k for n, k in configuration)
            for n, k in configuration:
                cost_ratios[n] += amount * k / demand[n] / value
        prices *= np.sqrt(cost_ratios)
        bound = max(bound, demand @ prices / solve_unbounded_knapsack(prices)[0][-1])


def round_solution(
    fractional: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to integer bin counts that meet the demand exactly.

    Bin counts are rounded down, and the remaining items are packed with best-fit decreasing:
    longest first, into the fullest bin with enough space.
    """
    capacity, unmet = len(demand) - 1, demand.tolist()
    groups = []
    for configuration, amount in fractional.most_common():
        if count := min(int(amount + 1e-6), *(unmet[n] // k for n, k in configuration)):
            for length, copies in configuration:
                unmet[length] -= count * copies
            groups.append(
                (capacity - sum(n * k for n, k in configuration), configuration, count)
            )
    groups.sort()

    for length in range(capacity, 0, -1):
        while unmet[length]:
            i = bisect_left(groups, (length,))
            free, items, count = (
                groups.pop(i) if i < len(groups) else (capacity, (), unmet[length])
            )
            copies = min(free // length, unmet[length])
            n_filled = min(count, unmet[length] // copies)
            unmet[length] -= n_filled * copies
            new_items = _to_configuration(
                Counter(dict(items)) + Counter({length: copies})
            )
            insort(groups, (free - copies * length, new_items, n_filled))
            if items and count > n_filled:
                insort(groups, (free, items, count - n_filled))

    bins: Counter[Configuration] = Counter()
    for _, configuration, count in groups:
        bins[configuration] += count
    return bins


def plan_bins(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of bins per configuration for a histogram of item lengths."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    return round_solution(solve_fractional(demand), demand)
