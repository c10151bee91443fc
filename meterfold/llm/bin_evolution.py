"""A single island of an island-model grouping genetic algorithm for bin packing.

Genes are whole bins, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing"
(1996). A packing is an array that maps each item to a bin index. Indices are contiguous from 0.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_UNPLACED = -1
_CROSSOVER_BINS = 8
_MUTATION_BINS = 4
# Relative noise applied to item lengths before sorting, for every initial packing but the first.
_INITIAL_POPULATION_NOISE = 0.02


class Island:
    """Evolves a population of packings for items with the given positive ``lengths``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized variants of it."""
        packings = []
        for noise in [0, *[_INITIAL_POPULATION_NOISE] * (population_size - 1)]:
            noisy_lengths = self._lengths * self._random.normal(
                1, noise, len(self._lengths)
            )
            empty_packing = np.full(len(noisy_lengths), _UNPLACED)
            packings.append(
                self._best_fit(empty_packing, np.argsort(-noisy_lengths, kind="stable"))
            )
        return packings

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top ``population_size`` packings, best first.

        Each generation produces one child, which replaces the worst packing if it is better, so
        the best is always retained. Stops early only if the bin count reaches the lower bound.
        """
        population = {self.cost(packing): packing for packing in packings}
        min_bins = self.lower_bound()
        for _ in range(generations):
            ranked_costs = sorted(population)[:population_size]
            if ranked_costs[0][0] <= min_bins:
                break
            population = {cost: population[cost] for cost in ranked_costs}
            recipient_rank, donor_rank = self._random.integers(
                len(ranked_costs), size=(2, 2)
            ).min(axis=1)
            child = self.cross(
                population[ranked_costs[recipient_rank]],
                population[ranked_costs[donor_rank]],
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins that contain an injected item are removed to avoid duplicates. As a mutation,
        a few more bins are removed, sampled by free space. Displaced items are first swapped with
        shorter ones to fill gaps, and the remaining items are placed with best-fit decreasing.
        """
        donor_loads = self._loads(donor)
        free_space = self._capacity - self._loads(recipient)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled_bins, _CROSSOVER_BINS)
        )
        is_removed = np.zeros(len(free_space), bool)
        is_removed[recipient[is_injected]] = True
        if free_space.any():
            is_removed[
                self._random.choice(
                    len(free_space), _MUTATION_BINS, p=free_space / free_space.sum()
                )
            ] = True
        child = np.where(is_removed, _UNPLACED, np.cumsum(~is_removed) - 1)[recipient]
        new_bin_indices = np.unique(donor[is_injected], return_inverse=True)[1]
        child[is_injected] = np.count_nonzero(~is_removed) + new_bin_indices
        self._swap_into_gaps(child)
        displaced = np.flatnonzero(child == _UNPLACED)
        longest_first = np.argsort(-self._lengths[displaced], kind="stable")
        return self._best_fit(child, displaced[longest_first])

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        The tie-breaker favors fuller bins, which leave the other bins closer to empty.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return the L2 lower bound of Martello and Toth (1990) on the number of bins."""
        counts = np.bincount(self._lengths, minlength=self._capacity + 1)
        # For each length, the count and total length of the items at least that long.
        suffix_counts = np.append(np.cumsum(counts[::-1])[::-1], 0)
        suffix_totals = np.append(
            np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1], 0
        )
        small_cutoffs = np.arange(self._capacity // 2 + 1)
        large_cutoffs = self._capacity - small_cutoffs + 1
        volume_bounds = (
            suffix_counts[large_cutoffs]
            - (suffix_totals[large_cutoffs] - suffix_totals[small_cutoffs])
            // self._capacity
        )
        return int(max(volume_bounds.max(), suffix_counts[self._capacity // 2 + 1]))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self._lengths)[1:].astype(np.int64)

    def _swap_into_gaps(self, packing: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones wherever that fills a bin exactly."""
        free_space = np.append(self._capacity - self._loads(packing), 0)
        swappable = self._random.permutation(np.flatnonzero(free_space[packing]))
        items_by_gap = defaultdict(list)
        for item, gap in zip(
            swappable.tolist(),
            (self._lengths + free_space[packing])[swappable].tolist(),
        ):
            items_by_gap[gap].append(item)
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            while candidates := items_by_gap[self._lengths[item]]:
                candidate = candidates.pop()
                if free_space[bin_index := packing[candidate]]:
                    packing[item], packing[candidate], free_space[bin_index] = (
                        bin_index,
                        _UNPLACED,
                        0,
                    )
                    item = candidate

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the bin with the least free space that can fit it."""
        free_space = self._capacity - self._loads(packing)
        num_bins, assignments = len(free_space), []
        # Encode each open bin as one integer with free space in the high 32 bits, to sort by it.
        open_bins = np.sort(
            (free_space << 32 | np.arange(num_bins))[free_space > 0]
        ).tolist()
        for shifted_length in (self._lengths[items] << 32).tolist():
            index = bisect_left(open_bins, shifted_length)
            if index < len(open_bins):
                entry = open_bins.pop(index) - shifted_length
            else:
                entry = (self._capacity << 32 | num_bins) - shifted_length
                num_bins += 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing[items] = assignments
        return packing
