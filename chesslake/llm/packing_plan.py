"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A pattern is a tuple of lengths that fit into one sequence together. The LP (Gilmore and Gomory,
1961) minimises the fractional number of sequences whose patterns cover the histogram. Its size
depends only on the capacity, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]

_PRICING_PASSES = 30
_UPDATES_PER_PASS = 300
# Primal amounts respond quickly to prices, and dual prices respond slowly to coverage. The product
# of the two step sizes stays well below one, which keeps the updates stable.
_PRIMAL_STEP_SIZE = 200.0
_DUAL_STEP_SIZE = 0.0005
# A pattern's initial amount and pruning threshold, as shares of what its rarest length allows.
_NEW_PATTERN_SHARE = 1e-3
_PRUNE_SHARE_THRESHOLD = 1e-7
_EPSILON = 1e-9
_MAX_LOG_GROWTH = 10.0


def find_best_patterns(prices: np.ndarray, lengths: np.ndarray) -> list[Pattern]:
    """For each of the ascending ``lengths``, return the highest-value pattern that contains it.

    ``prices`` has an entry for every length from 0 to the capacity. One knapsack table serves all
    lengths, since it stores the best pattern for every remaining capacity.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    best_pattern: list[Pattern] = [()] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        candidates = lengths[: np.searchsorted(lengths, space, "right")][::-1]
        totals = prices[candidates] + best_value[space - candidates]
        best_length = int(candidates[totals.argmax()])
        best_value[space], best_pattern[space] = totals.max(), (
            best_length,
            *best_pattern[space - best_length],
        )
    return [
        tuple(sorted((length, *best_pattern[capacity - length]), reverse=True))
        for length in lengths.tolist()
    ]


def _apply_multiplicative_weights(
    amounts: Mapping[Pattern, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Pattern, float], np.ndarray]:
    """Run primal-dual multiplicative weights updates, restricted to the given patterns.

    A pattern's amount grows while the total price of its lengths exceeds its cost of one sequence,
    and a length's price rises while its demand is not covered. The primal update uses prices
    adjusted for the current shortfall, which damps oscillation around the optimum.
    """
    entries = [
        (i, *item)
        for i, pattern in enumerate(amounts)
        for item in Counter(pattern).items()
    ]
    pattern_indices, lengths, multiplicities = np.array(entries).T
    weights = np.array(list(amounts.values()), float)
    for _ in range(_UPDATES_PER_PASS):
        coverage = np.bincount(
            lengths, multiplicities * weights[pattern_indices], len(demand)
        )
        shortfall = np.log((demand + _EPSILON) / (coverage + _EPSILON))
        adjusted_prices = prices * np.exp(shortfall / _PRIMAL_STEP_SIZE)
        pattern_values = np.bincount(
            pattern_indices, multiplicities * adjusted_prices[lengths]
        )
        growth = np.exp(
            np.minimum(_PRIMAL_STEP_SIZE * np.log(pattern_values), _MAX_LOG_GROWTH)
        )
        weights = np.maximum(weights * growth, _EPSILON)
        prices = np.maximum(prices * np.exp(_DUAL_STEP_SIZE * shortfall), _EPSILON)
    return dict(zip(amounts, weights.tolist())), prices


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return the fractional number of sequences per pattern needed to cover the histogram.

    Uses column generation: starting from a feasible packing, a knapsack pricing step adds patterns
    with negative reduced cost at the current prices.
    """
    lengths = np.array(sorted(histogram))
    demand = np.bincount(
        lengths, [histogram[length] for length in lengths], capacity + 1
    )
    prices = np.arange(capacity + 1) / capacity

    def get_max_amount(pattern: Pattern) -> float:
        return min(
            histogram[length] / multiplicity
            for length, multiplicity in Counter(pattern).items()
        )

    amounts, prices = _apply_multiplicative_weights(
        best_fit_decreasing({}, histogram, capacity), prices, demand
    )
    for _ in range(_PRICING_PASSES):
        amounts = {
            pattern: amount
            for pattern, amount in amounts.items()
            if amount > _PRUNE_SHARE_THRESHOLD * get_max_amount(pattern)
        }
        for pattern in find_best_patterns(prices, lengths):
            if prices[list(pattern)].sum() > 1:
                amounts.setdefault(
                    pattern, _NEW_PATTERN_SHARE * get_max_amount(pattern)
                )
        amounts, prices = _apply_multiplicative_weights(amounts, prices, demand)
    return amounts


def best_fit_decreasing(
    initial_plan: Mapping[Pattern, int], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Add each piece, longest first, to the fullest sequence it fits in, or else to a new one."""
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity)]
    for pattern, count in initial_plan.items():
        by_free_space[capacity - sum(pattern)].append((pattern, count))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern, count = (
                by_free_space[space].pop() if space < capacity else ((), math.inf)
            )
            per_sequence = min(space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            by_free_space[space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            if pattern and num_filled < count:
                by_free_space[space].append((pattern, count - num_filled))
            remaining -= num_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for pattern, count in (entry for entries in by_free_space for entry in entries):
        plan[pattern] += count
    return plan


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece has exactly one slot.

    The LP solution is rounded down, and best-fit decreasing places the remaining pieces.
    """
    if not histogram:
        return Counter()
    if min(histogram) < 1 or max(histogram) > capacity:
        raise ValueError(
            f"every length must lie between 1 and the capacity, {capacity}"
        )
    remaining, plan = Counter(histogram), Counter()
    for pattern, amount in Counter(
        solve_lp_relaxation(histogram, capacity)
    ).most_common():
        target_count = math.floor(amount + 0.05)
        while target_count and (available := Counter(pattern) & remaining):
            count = min(
                target_count,
                *(
                    remaining[length] // multiplicity
                    for length, multiplicity in available.items()
                ),
            )
            plan[tuple(available.elements())] += count
            remaining.subtract(
                {
                    length: multiplicity * count
                    for length, multiplicity in available.items()
                }
            )
            target_count -= count
    return best_fit_decreasing(plan, remaining, capacity)
