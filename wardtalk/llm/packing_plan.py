"""Plan the bin packing of pieces into sequences using only their length histogram.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory) minimizes the fractional number of sequences needed to cover the histogram. It
is solved by multiplicative weights (Plotkin, Shmoys and Tardos): each length has a price, and each
iteration solves a knapsack for the highest-value configuration, adds a small amount of it to the
solution and scales down the prices of its lengths.

Time and memory depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# (length, multiplicity) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Approximate iteration budget, divided evenly among the distinct lengths.
_SOLVER_STEPS = 8_192
_LEAST_STEPS_PER_LENGTH = 2
_MOST_STEPS_PER_LENGTH = 256
# Fraction by which one full step reduces a price.
_PRICE_STEP = 0.02
# The knapsack combines this many lengths freely, plus at most one piece of any other length.
_CORE_LENGTHS = 12
_ROUNDING_PASSES = 3


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, covering the histogram exactly.

    The LP relaxation is solved and rounded, then re-solved for the residual demand. The few
    remaining pieces are placed by best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and the capacity of {capacity}.")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    plan: Counter[Configuration] = Counter()
    for _ in range(_ROUNDING_PASSES):
        plan.update(_round_solution(solve_lp_relaxation(demand), demand))
    return _add_by_best_fit(plan, demand)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts covering ``demand[length]`` pieces of each length."""
    steps = _SOLVER_STEPS // max(np.count_nonzero(demand), 1)
    steps = min(max(steps, _LEAST_STEPS_PER_LENGTH), _MOST_STEPS_PER_LENGTH)
    lengths = np.arange(len(demand))
    residual = demand.astype(float)
    # Price per token. Long pieces are the hardest to place, so they start slightly higher.
    weights = np.where(demand > 0, 1 + _PRICE_STEP / 2 * lengths / len(demand), 0)
    amounts: dict[Configuration, float] = defaultdict(float)
    while config := _solve_pricing_knapsack(weights, demand):
        amount = min(
            min(demand[n] / steps, residual[n]) / multiplicity
            for n, multiplicity in config
        )
        amounts[config] += amount
        for length, multiplicity in config:
            residual[length] -= amount * multiplicity
            is_covered = residual[length] <= 1e-9 * demand[length]
            decay = (1 - _PRICE_STEP) ** (
                steps * amount * multiplicity / demand[length]
            )
            weights[length] *= 0 if is_covered else decay
    return amounts


def _solve_pricing_knapsack(weights: np.ndarray, demand: np.ndarray) -> Configuration:
    """Solve a bounded knapsack by dynamic programming over the lengths priced highest per token."""
    capacity = len(weights) - 1
    prices = weights * np.arange(capacity + 1)
    core_lengths = np.argpartition(-weights, min(_CORE_LENGTHS, capacity))[
        :_CORE_LENGTHS
    ]
    # best[n] is the maximum value of n tokens, initialized with one piece of any length or padding.
    best, stages = prices, []
    for length in core_lengths[weights[core_lengths] > 0].tolist():
        available = min(int(demand[length]), capacity // length)
        multiplicity = 1
        while available:
            multiplicity = min(multiplicity, available)
            stages.append((length, multiplicity, best))
            size = length * multiplicity
            prev_best = best
            best = best.copy()
            np.maximum(
                prev_best[size:],
                prev_best[:-size] + prices[length] * multiplicity,
                out=best[size:],
            )
            available = available - multiplicity
            multiplicity = 2 * multiplicity

    selected: Counter[int] = Counter()
    remaining_tokens = int(best.argmax())
    for length, multiplicity, prev_best in reversed(stages):
        if best[remaining_tokens] > prev_best[remaining_tokens]:
            selected[length] += multiplicity
            remaining_tokens -= length * multiplicity
        best = prev_best
    if prices[remaining_tokens]:
        selected[remaining_tokens] += 1
    return _as_configuration(selected)


def _round_solution(
    amounts: Mapping[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round to integer sequence counts, subtracting the placed pieces from ``demand`` in place.

    Amounts are rounded down, then up while demand remains, prioritizing configurations with long
    pieces.
    """
    plan: Counter[Configuration] = Counter()
    rounded_down = [(config, int(amount + 1e-9)) for config, amount in amounts.items()]
    rounded_up = [(config, 1) for config in sorted(amounts, reverse=True)]
    for configuration, target_count in rounded_down + rounded_up:
        count = min(
            target_count,
            *[
                int(demand[length]) // multiplicity
                for length, multiplicity in configuration
            ],
        )
        for length, multiplicity in configuration:
            demand[length] -= count * multiplicity
        plan[configuration] += count
    return +plan


def _add_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> dict[Configuration, int]:
    """Place the remaining demand by best-fit decreasing, batching sequences by configuration."""
    capacity = len(demand) - 1
    bins = sorted(
        (capacity - _count_tokens(config), config, count)
        for config, count in plan.items()
    )
    bins.append((capacity, (), int(demand.sum())))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, config, count = bins.pop(bisect_left(bins, (length,)))
            multiplicity = min(free_space // length, remaining)
            num_filled = min(count, remaining // multiplicity)
            extended_config = _as_configuration(
                Counter(dict(config)) + Counter({length: multiplicity})
            )
            insort(
                bins, (free_space - length * multiplicity, extended_config, num_filled)
            )
            if num_filled < count:
                insort(bins, (free_space, config, count - num_filled))
            remaining -= num_filled * multiplicity
    final_plan: Counter[Configuration] = Counter()
    for _, config, count in bins:
        final_plan[config] += count
    return {config: count for config, count in final_plan.items() if config}


def _as_configuration(multiplicity_by_length: Mapping[int, int]) -> Configuration:
    return tuple(sorted(multiplicity_by_length.items(), reverse=True))


def _count_tokens(configuration: Configuration) -> int:
    return sum(length * multiplicity for length, multiplicity in configuration)
