"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer, "A Hybrid Grouping Genetic
Algorithm for Bin Packing" (1996). Each gene represents a whole bin.

Items are sorted by descending length. A packing is an array mapping each item to a contiguous, zero-based bin index.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 4
_ELIMINATED_BINS = 6
_ORDER_NOISE = 0.02


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: Iterable[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to `size` packings, best first. An empty population is initialized first.

        Each generation produces one child, which replaces the worst packing unless the child is worse. The best
        packing is always retained, and evolution stops early once it reaches the lower bound on the bin count.
        """
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=bytes) or self._founders(size)
        }
        min_bins = -(-self.lengths.sum() // self.capacity)
        for _ in range(generations):
            costs = sorted(population)[:size]
            if costs[0][0] == min_bins:
                break
            tournaments = self.random.integers(len(costs), size=(2, 2))
            receiver, donor = (
                population[costs[min(candidates)]] for candidates in tournaments
            )
            child = self.mutate(self.cross(receiver, donor))
            population = {cost: population[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost that favours fewer bins, then uneven loads, since those are closer to emptying a bin."""
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins and repack receiver bins that overlap with them."""
        loads = self._fills(donor)
        is_injected = self._in_bins(
            donor,
            self.random.choice(np.flatnonzero(loads >= loads.mean()), _INJECTED_BINS),
        )
        is_displaced = self._in_bins(receiver, receiver[is_injected]) & ~is_injected
        return self.best_fit(
            np.where(is_injected, receiver.max() + 1 + donor, receiver),
            np.flatnonzero(is_displaced),
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few random bins, weighted by unused capacity, and repack their items."""
        waste = self.capacity + 1 - self._fills(packing)
        eliminated_bins = self.random.choice(
            len(waste), _ELIMINATED_BINS, p=waste / waste.sum()
        )
        return self.best_fit(
            packing,
            self._roughly_sorted(
                np.flatnonzero(self._in_bins(packing, eliminated_bins))
            ),
        )

    def best_fit(self, packing: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        """Remove the `displaced` items and reinsert each, in order, into the fullest bin that fits it or a new bin."""
        packing = packing.copy()
        retained_lengths = self.lengths.copy()
        retained_lengths[displaced] = 0
        slack = self.capacity - np.bincount(packing, retained_lengths).astype(np.int64)
        # Encode each bin's free capacity and index as one integer, so a plain sorted list orders bins by free capacity.
        base = len(slack) + len(displaced)
        next_bin = len(slack)
        usable = np.flatnonzero(
            (slack >= self.lengths[displaced].min(initial=self.capacity))
            & (slack < self.capacity)
        )
        open_bins = np.sort(slack[usable] * base + usable).tolist()
        for item, length in zip(displaced.tolist(), self.lengths[displaced].tolist()):
            best_fit_idx = bisect_left(open_bins, length * base)
            if best_fit_idx < len(open_bins):
                bin_key = open_bins.pop(best_fit_idx)
            else:
                bin_key = self.capacity * base + next_bin
                next_bin = next_bin + 1
            packing[item] = bin_key % base
            insort(open_bins, bin_key - length * base)
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and variants with a slightly perturbed item order."""
        items = np.arange(len(self.lengths))
        orders = [items, *(self._roughly_sorted(items) for _ in range(size - 1))]
        return [
            self.best_fit(np.zeros(len(items), np.int32), order) for order in orders
        ]

    def _roughly_sorted(self, items: np.ndarray) -> np.ndarray:
        return items[
            np.argsort(
                -self.lengths[items] * self.random.normal(1, _ORDER_NOISE, len(items))
            )
        ]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    @staticmethod
    def _in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(packing.max() + 1, bool)
        is_selected[bins] = True
        return is_selected[packing]
