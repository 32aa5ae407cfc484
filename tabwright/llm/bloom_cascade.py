"""Exact set membership with a Bloom filter cascade (Larisch et al. 2017), using only built-in Spark functions.

The first level contains the set's members. The second contains the first level's false positives within the key
universe, the third contains the members that are false positives of the second, and so on until none remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    count_if,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from tabwright.runtime import stored

MAX_CASCADE_BYTES = 8 << 20
MIN_HASHES = 6


class CascadeTooLargeError(ValueError):
    """Raised when the filters would be too large to ship with every task."""


def _bit_position(key: Column, depth: int, hash_no: Column, n_bytes: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_no, key), lit(8 * n_bytes))


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter in the cascade. Its hash functions are salted with ``depth``."""

    depth: int
    n_hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys_df: DataFrame, depth: int, n_hashes: int, n_bytes: int
    ) -> BloomLevel:
        """Build a filter from the ``key`` column. Bits are pre-aggregated into 64-bit words before the shuffle."""
        words_df = (
            keys_df.select(
                "key", explode(sequence(lit(1), lit(n_hashes))).alias("hash_no")
            )
            .select(
                _bit_position(col("key"), depth, col("hash_no"), n_bytes).alias(
                    "position"
                )
            )
            .groupBy(shiftright("position", 6))
            .agg(expr("bit_or(shiftleft(1L, int(position & 63)))"))
        )
        bits = bytearray(n_bytes)
        for word_index, word in words_df.collect():
            bits[8 * word_index : 8 * word_index + 8] = word.to_bytes(
                8, "little", signed=True
            )
        return cls(depth, n_hashes, bytes(bits))

    def might_contain(self, key: Column) -> Column:
        """Test membership with no false negatives and a false positive rate of about ``2 ** -n_hashes``."""

        def is_bit_set(hash_no: Column) -> Column:
            position = _bit_position(key, self.depth, hash_no, len(self.bits))
            byte = substring(lit(self.bits), shiftright(position, 3).cast("int") + 1, 1)
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Membership tests are exact only for keys in the universe it was built from."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: float = MAX_CASCADE_BYTES,
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a ``key`` column. Keys are deduplicated and nulls are dropped."""
        labeled_df = members_df.selectExpr("key", "true as listed").union(
            universe_df.selectExpr("key", "false as listed")
        )
        unresolved_df = (
            labeled_df.filter("key is not null")
            .groupBy("key")
            .agg(bool_or("listed").alias("listed"))
        )
        levels: list[BloomLevel] = []
        while True:
            unresolved_df = stored(unresolved_df)
            is_included = col("listed") == (len(levels) % 2 == 0)
            n_included, n_excluded = unresolved_df.agg(
                count_if(is_included), count_if(~is_included)
            ).first()
            if not n_included:
                return cls(tuple(levels))
            # Target fewer false positives than included keys, so the size is linear in the number of members and
            # only logarithmic in the size of the universe.
            n_hashes = max(MIN_HASHES, (n_excluded // n_included).bit_length())
            n_bytes = 8 * math.ceil(n_included * n_hashes / math.log(2) / 64)
            if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
                raise CascadeTooLargeError(
                    f"The cascade needs more than {max_bytes:,} bytes."
                )
            levels.append(
                BloomLevel.of(
                    unresolved_df.filter(is_included), len(levels), n_hashes, n_bytes
                )
            )
            unresolved_df = unresolved_df.filter(
                is_included | levels[-1].might_contain(col("key"))
            )

    def contains(self, key: Column) -> Column:
        """Test membership. The first level to reject the key decides: it is a member if that level holds non-members."""
        is_member = lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = when(level.might_contain(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return key.isNotNull() & is_member
