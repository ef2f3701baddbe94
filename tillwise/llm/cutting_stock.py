"""Plan sequence packing from a histogram of piece sizes, using column generation (Gilmore and Gomory 1961).

A histogram is an array whose entry ``s`` counts the pieces of size ``s``, from 0 to the sequence capacity.
A pattern is the histogram of a single sequence. The size of both arrays is independent of the corpus size.
"""

from __future__ import annotations

import warnings

import numpy as np

# Iteration limit to guard against floating-point cycling, several times the usual need. Reaching it emits a warning.
MAX_PRICINGS_PER_SIZE = 20
PIVOTS_PER_PRICING = 24
EPSILON = 1e-7


def round_up_rare_sizes(histogram: np.ndarray, max_waste: float) -> np.ndarray:
    """Round rare sizes up to the next observed size, cheapest first, adding at most a ``max_waste`` fraction in total.

    This shrinks the linear program, which has one row per size. Small or frequent sizes stay exact.
    """
    sizes = np.flatnonzero(histogram)
    counts = histogram[sizes]
    waste_budget = max_waste * (sizes @ counts)
    while len(sizes) > 1:
        costs = counts[:-1] * np.diff(sizes)
        cheapest = costs.argmin()
        waste_budget -= costs[cheapest]
        if waste_budget < 0:
            break
        counts[cheapest + 1] += counts[cheapest]
        sizes = np.delete(sizes, cheapest)
        counts = np.delete(counts, cheapest)
    demand = np.zeros_like(histogram)
    demand[sizes] = counts
    return demand


def cutting_patterns(
    demand: np.ndarray, gap: float = 3e-4
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that meet the demand exactly with a near-minimal number of sequences.

    The LP solution is rounded down. The residual demand, less than one sequence per pattern,
    is packed greedily, largest piece first.
    """
    remaining, plan = demand.copy(), []

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        in_pattern = pattern > 0
        count = int(
            min(max_count, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if count:
            remaining[in_pattern] -= count * pattern[in_pattern]
            plan.append((pattern, count))

    for pattern, count in zip(*solve_lp_relaxation(demand, gap)):
        add_pattern(pattern, count + 0.01)
    while remaining.any():
        add_pattern(_pack_largest_first(remaining), np.inf)
    return plan


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional counts, within a relative ``gap`` or half a sequence of the optimum.

    Uses the revised simplex method with one basic pattern per size. A knapsack subproblem over the dual prices
    finds patterns with negative reduced cost, which enter the basis by the steepest-edge rule.
    If the solver does not converge, it warns with the remaining optimality gap; the solution is still feasible.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    # Perturb the demand slightly upwards to prevent cycling among degenerate bases.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(demand)
    )
    patterns, counts = _build_greedy_basis(perturbed_demand)
    inverse = _invert_greedy_basis(patterns[:, sizes].T)
    lower_bound = perturbed_demand[sizes] @ sizes / capacity
    for _ in range(MAX_PRICINGS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        candidates = solve_pricing_knapsack(sizes, prices, capacity)
        candidate_values = candidates @ prices
        # The current objective divided by the best pattern value is a lower bound on the optimum (Farley 1990).
        lower_bound = max(lower_bound, counts.sum() / candidate_values.max())
        if counts.sum() - lower_bound <= max(gap * lower_bound, 0.5):
            break
        directions = inverse @ candidates.T
        for _ in range(PIVOTS_PER_PRICING):
            slopes = (directions.sum(axis=0) - 1) / np.sqrt(
                np.einsum("sc,sc->c", directions, directions)
            )
            entering = slopes.argmax()
            if slopes[entering] <= EPSILON:
                break
            direction = directions[:, entering].copy()
            eligible_rows = np.flatnonzero(direction > EPSILON)
            leaving = eligible_rows[
                np.argmin(counts[eligible_rows] / direction[eligible_rows])
            ]
            for values in (inverse, directions, counts):
                _pivot(values, direction, leaving)
            counts, patterns[leaving, sizes] = (
                np.maximum(counts, 0),
                candidates[entering],
            )
    if counts.sum() - lower_bound > max(gap * lower_bound, 0.5):
        warnings.warn(
            f"the packing plan may be {counts.sum() / lower_bound - 1:.2%} above the fewest sequences",
            stacklevel=2,
        )
    return patterns, counts


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack, returning for each positively priced size the highest-value pattern containing it.

    Prices and patterns have one entry per element of ``sizes``, which must be in ascending order.
    """
    best_value, (last_item, copies) = np.zeros(capacity + 1), np.zeros(
        (2, capacity + 1), np.int64
    )
    priced_items = np.flatnonzero(prices > 0)
    for item, size, price in zip(
        priced_items, sizes[priced_items].tolist(), prices[priced_items]
    ):
        # Skip sizes dominated by smaller ones; add the rest by binary splitting (1, 2, 4... copies at a time).
        for power in range(
            (capacity // size).bit_length() if price > best_value[size] else 0
        ):
            new_value = best_value[: -(size << power)] + price * (1 << power)
            improved = np.flatnonzero(new_value > best_value[size << power :]) + (
                size << power
            )
            best_value[improved], last_item[improved], copies[improved] = (
                new_value[improved - (size << power)],
                item,
                1 << power,
            )
    patterns = np.eye(len(sizes))[priced_items]
    free_capacity = capacity - sizes[priced_items]
    while copies[free_capacity].any():
        patterns[np.arange(len(priced_items)), last_item[free_capacity]] += copies[
            free_capacity
        ]
        free_capacity = (
            free_capacity - copies[free_capacity] * sizes[last_item[free_capacity]]
        )
    return patterns


def _pivot(values: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Apply a simplex pivot in place to ``values``, which has one row per basic pattern."""
    pivot_row = values[leaving] / direction[leaving]
    values -= np.multiply.outer(direction, pivot_row)
    values[leaving] = pivot_row


def _build_greedy_basis(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial simplex basis. Each pattern exhausts one size, so the patterns are linearly independent."""
    remaining = demand.copy()
    num_sizes = np.count_nonzero(demand)
    patterns = np.zeros((num_sizes, len(demand)), np.int64)
    counts = np.zeros(num_sizes)
    for i in range(num_sizes):
        pattern = patterns[i] = _pack_largest_first((remaining > 0) * len(demand))
        sizes = np.flatnonzero(pattern)
        limiting_size = sizes[np.argmin(remaining[sizes] / pattern[sizes])]
        counts[i] = remaining[limiting_size] / pattern[limiting_size]
        remaining[sizes] = np.maximum(
            remaining[sizes] - counts[i] * pattern[sizes], EPSILON**2
        )
        remaining[limiting_size] = 0
    return patterns, counts


def _invert_greedy_basis(basis: np.ndarray) -> np.ndarray:
    """Invert the greedy ``[size, pattern]`` basis by substitution, since it is triangular up to a row permutation.

    ``numpy.linalg.inv`` can hang with OpenBLAS 0.3.30 after the process forks, which happens when Spark starts.
    """
    identity = np.eye(len(basis))
    inverse = np.zeros(basis.shape)
    for pivot, size in sorted(
        (np.flatnonzero(row)[-1], size) for size, row in enumerate(basis)
    ):
        inverse[pivot] = (
            identity[size] - basis[size, :pivot] @ inverse[:pivot]
        ) / basis[size, pivot]
    return inverse


def _pack_largest_first(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1]:
        pattern[size] = min(remaining[size], free_capacity // size)
        free_capacity -= size * pattern[size]
    return pattern
