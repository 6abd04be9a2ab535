"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a bin, represented as ``(remaining capacity, items)``. A packing is a sorted list of
bins, so the fullest come first and the best fit for an item can be found by binary search.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

Bin = tuple[int, tuple[int, ...]]
Packing = list[Bin]

# Maximum number of bins injected from the donor parent and emptied by mutation, respectively.
_INJECTED_BINS = 12
_EMPTIED_BINS = 4


def packing_cost(packing: Packing) -> tuple[int, int]:
    """Return a cost that favours fewer bins, then free space concentrated in a few bins.

    Nearly empty bins are easier to eliminate in later generations.
    """
    return len(packing), -sum(free_space * free_space for free_space, _ in packing)


@dataclass
class Island:
    """Evolves a population of packings. Items are identified by their index in ``lengths``."""

    lengths: Sequence[int]
    capacity: int
    chance: random.Random

    @cached_property
    def fewest_bins(self) -> int:
        """A lower bound on the number of bins.

        The total length must fit, and no two items larger than half the capacity can share a bin.
        """
        volume_bound = -(-sum(self.lengths) // self.capacity)
        return max(
            volume_bound, sum(2 * length > self.capacity for length in self.lengths), 1
        )

    def evolve(
        self, population: list[Packing], size: int, generations: int
    ) -> list[Packing]:
        """Grow the population to ``size``, evolve it and return it sorted by ascending cost.

        Stops early once a packing reaches the lower bound.
        """
        ranked = sorted((packing_cost(packing), packing) for packing in population)
        for _ in range(max(size - len(ranked), 0) + generations):
            if ranked and len(ranked[0][1]) <= self.fewest_bins:
                return [ranked[0][1]]
            if len(ranked) < size:
                # Seed with best-fit decreasing so the result is never worse than that baseline.
                child = self._best_fit(
                    [], range(len(self.lengths)), disorder=0.3 * bool(ranked)
                )
            else:
                (_, recipient), (_, donor) = self.chance.sample(ranked, 2)
                child = self._cross(recipient, donor)
            insort(ranked, (packing_cost(child), child))
            del ranked[size:]
        return [packing for _, packing in ranked]

    def places(self, packing: Packing) -> tuple[list[int], list[int]]:
        """Return each item's bin id and its offset within that bin."""
        bin_ids = [0] * len(self.lengths)
        offsets = [0] * len(self.lengths)
        for bin_id, (_, items) in enumerate(packing):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += self.lengths[item]
        return bin_ids, offsets

    def packing(self, bin_ids: Sequence[int]) -> Packing:
        """Build a packing from each item's bin id."""
        items_by_bin: dict[int, list[int]] = {}
        for item, bin_id in enumerate(bin_ids):
            items_by_bin.setdefault(bin_id, []).append(item)
        return sorted(
            (self.capacity - sum(self.lengths[item] for item in items), tuple(items))
            for items in items_by_bin.values()
        )

    def _cross(self, recipient: Packing, donor: Packing) -> Packing:
        """Apply crossover: inject well-filled donor bins and repack the recipient bins they overlap.

        As a mutation, some of the emptiest bins are also repacked.
        """
        multi_item_bins = [gene for gene in donor if len(gene[1]) > 1]
        fullest_bins = multi_item_bins[: (len(multi_item_bins) + 1) // 2]
        num_injected = min(self.chance.randint(1, _INJECTED_BINS), len(fullest_bins))
        injected_bins = self.chance.sample(fullest_bins, num_injected)
        injected_items = {item for _, items in injected_bins for item in items}
        mutation_start = len(recipient) - self.chance.randint(1, _EMPTIED_BINS)
        intact_bins, unassigned = [], []
        for index, gene in enumerate(recipient):
            if index < mutation_start and injected_items.isdisjoint(gene[1]):
                intact_bins.append(gene)
            else:
                unassigned += [item for item in gene[1] if item not in injected_items]
        return self._best_fit(
            sorted(intact_bins + injected_bins), unassigned, self.chance.random()
        )

    def _best_fit(
        self, packing: Packing, items: Iterable[int], disorder: float
    ) -> Packing:
        """Insert items by best-fit decreasing, with sort-key noise scaled by ``disorder``."""

        def perturb_length(item: int) -> float:
            return self.lengths[item] * (1 + disorder * self.chance.random())

        for item in sorted(items, key=perturb_length, reverse=True):
            length = self.lengths[item]
            index = bisect_left(packing, (length,))
            free_space, bin_items = (
                packing.pop(index) if index < len(packing) else (self.capacity, ())
            )
            insort(packing, (free_space - length, (*bin_items, item)))
        return packing
