"""Genetic operators for bin packing (Falkenauer 1996). Genes are whole bins; a packing maps each item to its bin."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

DISPLACED = -1
MAX_INJECTED_BINS = 12
MAX_EMPTIED_BINS = 12
ORDER_JITTER = 0.03


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings for one list of items."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, which make the lightest bins easier to empty."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, jitter: float = 0) -> np.ndarray:
        """Assign displaced items to bins using best-fit decreasing. ``jitter`` adds noise to the sort order."""
        packing, is_placed = packing.copy(), packing != DISPLACED
        is_used = np.bincount(packing[is_placed]) > 0
        packing[is_placed] = (np.cumsum(is_used) - 1)[packing[is_placed]]
        residuals = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(np.int64)
        n_bins, base = len(residuals), len(packing)
        open_bins = np.sort(
            (residuals * base + np.arange(n_bins))[residuals > 0]
        ).tolist()

        items = np.flatnonzero(~is_placed)
        items = items[
            np.argsort(
                -self.lengths[items] * self.random.normal(1, jitter, len(items)),
                kind="stable",
            )
        ]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            index = bisect_left(open_bins, length * base)
            residual, bin_id = (
                divmod(open_bins.pop(index), base)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            packing[item] = bin_id
            if residual > length:
                insort(open_bins, (residual - length) * base + bin_id)
        return packing

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized variants of it.

        Including the unjittered packing guarantees that no result is worse than best-fit decreasing.
        """
        unpacked = np.full(len(self.lengths), DISPLACED, np.int32)
        return [self.best_fit(unpacked, ORDER_JITTER * bool(i)) for i in range(size)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that overlap them, and repack the displaced items.

        Selection favors donor bins whose items gain the most in bin load by moving.
        """
        donor_loads = self.loads(donor)
        gains = np.bincount(
            donor, self.lengths * (donor_loads[donor] - self.loads(receiver)[receiver])
        )
        scores = (
            (donor_loads >= np.median(donor_loads))
            * (np.maximum(gains, 0) + 1)
            * self.random.random(len(gains))
        )
        injected_bins = np.argsort(-scores)[
            : self.random.integers(1, MAX_INJECTED_BINS + 1)
        ]
        is_injected = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), DISPLACED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, weighted by residual capacity, and repack their items in a jittered order."""
        residuals = self.capacity - self.loads(packing)
        sampling_keys = self.random.exponential(size=len(residuals)) / (residuals + 1)
        emptied_bins = np.argsort(sampling_keys)[
            : self.random.integers(2, MAX_EMPTIED_BINS + 1)
        ]
        return self.best_fit(
            np.where(np.isin(packing, emptied_bins), DISPLACED, packing),
            10 * ORDER_JITTER,
        )

    def evolve(
        self, packings: Iterable[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``size`` packings, best first. Stop early at the lower bound on the bin count."""
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        # Deduplicate by cost to keep the population from filling up with copies.
        population = {self.cost(packing): packing for packing in packings}
        for child_index in range(n_children):
            costs = sorted(population)[:size]
            if costs[0][0] == min_bins:
                break
            population = {cost: population[cost] for cost in costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            parent = population[costs[min(rank_a, rank_b)]]
            donor = population[costs[donor_rank]]
            child = (
                self.mutate(parent)
                if child_index % 2 or parent is donor
                else self.crossover(parent, donor)
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]
