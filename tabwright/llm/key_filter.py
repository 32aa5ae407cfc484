"""A bounded-size Bloom filter over a table's 64-bit hashes, used to drop non-matching keys before a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_CELLS = 1 << 21
KEYS_PER_CELL = 4
# Three 6-bit fields of a key each select a bit in the same 64-bit cell. The higher bits select the cell.
BIT_SHIFTS, CELL_SHIFT = (0, 6, 12), 18
KEY_BATCH_SIZE = 1 << 13


def in_cache_sized_steps(
    function: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    """Wrap an element-wise function to run in chunks, so its intermediate arrays stay in the CPU cache."""

    @wraps(function)
    def wrapper(*arrays: np.ndarray) -> np.ndarray:
        starts = range(0, max(len(arrays[0]), 1), KEY_BATCH_SIZE)
        return np.concatenate(
            [
                function(*[arr[start : start + KEY_BATCH_SIZE] for arr in arrays])
                for start in starts
            ]
        )

    return wrapper


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a table's keys. It has no false negatives, and its false positive rate rises as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> KeyFilter:
        """Build a filter from the table's ``key`` column."""
        cells = np.zeros(
            min(1 << (table.count() // KEYS_PER_CELL).bit_length(), MAX_CELLS), np.int64
        )
        cell_index = (
            shiftright("key", CELL_SHIFT).bitwiseAND(len(cells) - 1).cast("int")
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in BIT_SHIFTS
            )
        )
        cell_masks = (
            table.groupBy(cell_index.alias("cell"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False only for keys that are definitely not in the table."""
        return in_cache_sized_steps(self._probe)(keys)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        masks = np.zeros_like(keys)
        for shift in BIT_SHIFTS:
            masks |= 1 << (keys >> shift & 63)
        return self.cells[keys >> CELL_SHIFT & (len(self.cells) - 1)] & masks == masks
