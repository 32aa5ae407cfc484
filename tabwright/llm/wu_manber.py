"""Multi-pattern search for equal-length patterns in a sequence of word IDs (Wu and Manber 1994)."""

from __future__ import annotations

import numpy as np

from tabwright.llm.word_scan import concat_ranges

# The text is split into lanes of this size, each with its own cursor, so every step is vectorized in NumPy.
LANE_WORDS = 128
SLOTS_PER_PATTERN = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the ``window_size`` symbols before each position in ``ends``. The high bits are the best mixed."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(window_size, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _MULTIPLIER
    return hashes


class WuManber:
    """Shift and hash tables for the distinct patterns ``symbols[start:start + length]``.

    ``shifts`` maps the hash of a block of words to the minimum distance to the next possible pattern end. When the
    shift is 0, the same hash identifies a bucket of candidate patterns. Buckets are sorted by the hash of the prefix
    before the block, so a common suffix such as "of the" needs a binary search rather than a linear scan.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = symbols
        self.starts = starts
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.slot_bits = (SLOTS_PER_PATTERN * len(starts)).bit_length()
        max_shift = min(length - self.block + 1, np.iinfo(np.uint8).max)
        self.shifts = np.full(1 << self.slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(symbols, starts + length - shift)] = shift
        keys = self._bucket_keys(symbols, starts + length)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.bucketed]

    def _slots(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(text, ends, self.block) >> (64 - self.slot_bits)

    def _bucket_keys(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_windows(text, ends - self.block, self.length - self.block)
        return (
            self._slots(text, ends) << (64 - self.slot_bits)
            | prefix_hashes >> self.slot_bits
        )

    def stops(self, text: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the end positions of candidate matches and the number of positions visited."""
        cursors = np.arange(self.length, len(text) + 1, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(text) + 1)
        candidate_ends, n_visited = [cursors[:0]], 0
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            n_visited += len(cursors)
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidate_ends), n_visited

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``text`` and the pattern index of every match."""
        ends, _ = self.stops(text)
        keys = self._bucket_keys(text, ends)
        first = np.searchsorted(self.keys, keys)
        n_candidates = np.searchsorted(self.keys, keys, "right") - first
        positions = np.repeat(ends - self.length, n_candidates)
        pattern_ids = self.bucketed[concat_ranges(first, n_candidates)]
        for offset in range(self.length):
            is_match = (
                text[positions + offset]
                == self.symbols[self.starts[pattern_ids] + offset]
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids
