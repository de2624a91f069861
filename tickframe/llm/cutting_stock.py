"""Sequence packing as a cutting stock problem, planned from the length histogram alone.

A *configuration* is a multiset of lengths that fits into one sequence. The configuration linear program (LP) chooses
how often to use each one to cover all lengths with the fewest sequences. It is solved by multiplicative weights
(Garg and Koenemann, 2007): each length has a price, a knapsack solver finds the highest-priced configuration, a small
amount of it is added, and the prices of its lengths decay. The LP operates on buckets of similar lengths. Rounding
then picks an integer count per configuration, assigns actual lengths, and fills each sequence using best fit.

Running time depends on the capacity, not on the number of pieces.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout with ``copies[length]`` pieces of each length, repeated ``sequences`` times."""

    copies: dict[int, int]
    sequences: int


def plan_patterns(
    histogram: dict[int, int], capacity: int, classes: int = 128
) -> list[Pattern]:
    """Return patterns that together pack exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    bucket_width = -(-capacity // classes)
    demand = np.zeros(capacity // bucket_width + 1)
    for length, count in histogram.items():
        demand[min(max(1, round(length / bucket_width)), len(demand) - 1)] += count

    remaining = _RemainingPieces(histogram, capacity)
    carry = 0.0
    for configuration, amount in sorted(
        solve_configuration_lp(demand).items(), reverse=True
    ):
        # Carry the fractional part over to the next configuration, which is similar because of the sort order.
        carry += amount
        n_needed, carry = int(carry), carry % 1
        max_lengths = [
            size * bucket_width + bucket_width // 2 for size in configuration
        ]
        while n_needed and remaining.has_between(
            max_lengths[0] - bucket_width, max_lengths[0]
        ):
            n_needed -= remaining.take(max_lengths[:-1] or max_lengths, n_needed)
    while remaining.has_between(1, capacity):
        remaining.take([capacity], math.inf)
    return remaining.patterns


def solve_configuration_lp(
    demand: np.ndarray, step: float = 0.05, decay: float = 0.5
) -> Counter[tuple[int, ...]]:
    """Return fractional configuration counts that cover ``demand[size]`` for each size. Capacity is the last index.

    Each iteration covers at most a fraction ``step`` of any size's demand. A size's price is initialized to the size,
    multiplied by ``exp(-decay * fraction covered)``, and set to zero once its demand is met.
    """
    amounts = Counter()
    unmet_demand = demand.astype(float)
    prices = np.where(demand > 0, np.arange(len(demand), dtype=float), 0)
    while prices.any():
        configuration = solve_knapsack(prices)
        sizes, copies = np.unique(configuration, return_counts=True)
        amount = (np.minimum(step * demand[sizes], unmet_demand[sizes]) / copies).min()
        amounts[configuration] += amount
        unmet_demand[sizes] -= amount * copies
        prices[sizes] *= np.exp(-decay * amount * copies / demand[sizes]) * (
            unmet_demand[sizes] > 1e-9 * demand[sizes]
        )
    return amounts


def solve_knapsack(prices: np.ndarray) -> tuple[int, ...]:
    """Maximize total price in an unbounded knapsack by dynamic programming. Return the chosen sizes, largest first."""
    best_total = np.zeros(len(prices))
    last_size = [0] * len(prices)
    for capacity in range(1, len(prices)):
        totals = best_total[:capacity] + prices[capacity:0:-1]
        remainder = int(totals.argmax())
        best_total[capacity], last_size[capacity] = (
            totals[remainder],
            capacity - remainder,
        )
    sizes, capacity = [], len(prices) - 1
    while capacity:
        sizes.append(last_size[capacity])
        capacity -= last_size[capacity]
    return tuple(sorted((size for size in sizes if prices[size] > 0), reverse=True))


class _RemainingPieces:
    """Tracks the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self._left = np.zeros(capacity + 1, np.int64)
        # Length 0 is an always-available sentinel that means no piece is taken.
        self._left[[0, *histogram]] = [1, *histogram.values()]
        self.patterns: list[Pattern] = []

    def has_between(self, min_length: int, max_length: int) -> bool:
        return self._left[max(1, min_length) : max_length + 1].any()

    def take(self, max_lengths: list[int], max_sequences: float) -> int:
        """Add a pattern, use it for at most ``max_sequences`` sequences, and return the number of sequences filled.

        The pattern takes one piece per limit in ``max_lengths`` and fills the rest using best fit. For the last of
        several limits, it picks the piece whose best fit leaves the least free space, preferring the longest on ties.
        """
        available = self._left.copy()
        free_space = len(self._left) - 1
        for slot, limit in enumerate(max_lengths, 1):
            lengths = np.flatnonzero(available[: free_space + 1])
            candidates = lengths[lengths <= limit][::-1][
                : None if slot == len(max_lengths) > 1 else 1
            ]
            best_fits = lengths[
                np.searchsorted(lengths, free_space - candidates, side="right") - 1
            ]
            length = candidates[(candidates + best_fits).argmax()]
            available[length] -= length > 0
            free_space -= length
        while length := np.flatnonzero(available[: free_space + 1])[-1]:
            count = min(available[length], free_space // length)
            available[length] -= count
            free_space -= count * length

        copies = self._left - available
        lengths = np.flatnonzero(copies)[::-1]
        n_sequences = int(min(max_sequences, *self._left[lengths] // copies[lengths]))
        self._left -= copies * n_sequences
        self.patterns.append(
            Pattern(
                dict(zip(lengths.tolist(), copies[lengths].tolist(), strict=True)),
                n_sequences,
            )
        )
        return n_sequences
