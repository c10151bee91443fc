"""A compressed full-text index over the passages of one shard, with batched pattern search.

This is the FM-index of Ferragina and Manzini, "Opportunistic Data Structures with Applications"
(2000). Neither the text nor its suffix array is stored: one wavelet tree holds the Burrows-Wheeler
transform, and another holds the passage id of each suffix.
"""

import numpy as np

from meterfold.llm import arrays


class WaveletTree:
    """A sequence of small integers, stored as one bit vector per bit position.

    The nodes of each level are concatenated in that vector, zero branches first, as in Claude,
    Navarro and Ordóñez, "The wavelet matrix" (2015). Intervals are passed as a 2 x N array with
    one ``[start, end)`` pair per column.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit_index in reversed(range(int(values.max()).bit_length())):
            is_set = (values & (1 << bit_index)) != 0
            self._levels.append((bit_index, _BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before the position) plus its leaf offset."""
        for bit_index, bits in self._levels:
            rank1 = bits.rank(positions)
            positions = np.where(
                (values & (1 << bit_index)) != 0, rank1 + bits.zeros, positions - rank1
            )
        return positions

    def least(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval. Intervals must be non-empty."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for _, bits in self._levels:
            rank1 = bits.rank(intervals)
            rank0 = intervals - rank1
            all_ones = rank0[0] == rank0[1]
            min_values = 2 * min_values + all_ones
            intervals = np.where(all_ones, rank1 + bits.zeros, rank0)
        return min_values


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)
        self.zeros = len(bits) - int(self._ones_through[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices = positions >> 6
        remaining_bits = self._blocks.take(block_indices) >> (positions & 63).view(
            np.uint64
        )
        return self._ones_through.take(block_indices) - np.bitwise_count(remaining_bits)


class FMIndex:
    """An index of non-empty passages of positive symbols, numbered from 0 in ``bounds`` order."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        text = np.insert(symbols.astype(np.int32), bounds[1:], 0)
        suffix_array = _build_suffix_array(text)
        passage_ids = arrays.group_indices(bounds + np.arange(len(bounds))).astype(
            np.int32
        )
        self._transform = WaveletTree(text[suffix_array - 1])
        self._passages = WaveletTree(passage_ids[suffix_array])
        self._size = len(text)
        first_rows = arrays.sizes_to_bounds(np.bincount(text))[:-1]
        alphabet = np.arange(len(first_rows))
        self._leaf_to_row = first_rows - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        passage_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:end]`` in the index.

        A pattern matches only passages with an id below its entry in ``passage_limits``. Symbols
        must come from the index's alphabet, and patterns must be non-empty. Backward search extends
        all matches by one symbol per step and drops a pattern once no eligible occurrence remains.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        length = 0
        while len(active):
            length += 1
            symbol = symbols[ends[active] - length]
            prev_counts = intervals[1] - intervals[0]
            intervals = (
                self._transform.descend(symbol, intervals) + self._leaf_to_row[symbol]
            )
            has_match = intervals[1] > intervals[0]
            # The minimum passage id can only change when a pattern's occurrence count drops.
            narrowed = np.flatnonzero(
                has_match & (intervals[1] - intervals[0] < prev_counts)
            )
            min_passage_ids = self._passages.least(intervals.take(narrowed, axis=1))
            has_match[narrowed] = min_passage_ids < passage_limits[active[narrowed]]
            match_lengths[active[has_match]] = length
            can_extend = has_match & (ends[active] - length > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each zero acts as a unique passage terminator."""
    terminators = np.flatnonzero(text == 0)
    ranks = text.astype(np.int64) + len(terminators)
    ranks[terminators] = np.arange(len(terminators))
    prefix_length = 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        ranks[suffix_array] = arrays.sizes_to_bounds(
            np.diff(rank_pairs[suffix_array]) != 0
        )
        if ranks[suffix_array[-1]] == len(text) - 1:
            return suffix_array
        prefix_length *= 2
