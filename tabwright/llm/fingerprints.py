"""Locality-sensitive text fingerprints based on quartile digests (after TLSH, Oliver et al. 2013).

Byte triplets from a sliding window are hashed into 128 buckets. A digest is 68 hexadecimal digits: two for the
logarithm of the length, one for each of two ratios between the quartiles of the bucket counts, and two bits per
bucket that encode the quartile of its count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    conv,
    least,
    lit,
    shiftright,
    substring,
)

from tabwright.llm.batches import prepare_workers

N_BUCKETS = 128
WINDOWS_AT_ONCE = 1 << 14
LENGTH_STEP = 1.25

# The six triplets of a five-byte window that include its first byte, each with its own hash multiplier.
TRIPLETS = [
    (0, second, third) for second in range(1, 4) for third in range(second + 1, 5)
]
_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in triplet)] for triplet in TRIPLETS], np.uint64
)
_MULTIPLIERS = np.array(
    [[xxhash.xxh64_intdigest(bytes(triplet)) | 1] for triplet in TRIPLETS], np.uint64
)

# Distance terms: each bucket adds the difference between its quartile codes, or 6 for opposite extremes. Each step
# between length or ratio codes adds a fixed penalty, up to a cap.
MAX_BUCKET_DISTANCE = 6
HEADER_STEP_PENALTY = 4
MAX_HEADER_STEPS = 8
MAX_DISTANCE = (
    N_BUCKETS * MAX_BUCKET_DISTANCE + 3 * MAX_HEADER_STEPS * HEADER_STEP_PENALTY
)


def bucket_counts(data: bytes) -> np.ndarray:
    """Count the triplets in each bucket. A window starts at every byte, so even very short texts produce triplets."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(data), WINDOWS_AT_ONCE):
        buckets = windows[start : start + WINDOWS_AT_ONCE].copy() & _MASKS
        buckets *= _MULTIPLIERS
        buckets >>= np.uint64(65 - N_BUCKETS.bit_length())
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=N_BUCKETS)
    return counts


def digest(data: bytes) -> str:
    """Return the hex fingerprint of ``data``, which is all zeros for empty input."""
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    length_code = int(math.log(1 + len(data), LENGTH_STEP))
    packed_codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    header = f"{length_code:02x}{15 * q1 // (q3 or 1):x}{15 * q2 // (q3 or 1):x}"
    return header + packed_codes.astype(np.uint8).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """Compute the digest of a UTF-8 text or binary column, without truncation. Null is treated as empty.

    The digest depends only on the value, so equal texts and duplicate rows get equal fingerprints without a shuffle.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("string")
    def digests(contents: pa.Array) -> pa.Array:
        return pa.array(
            [digest(content.as_py() or b"") for content in contents], pa.string()
        )

    return digests(text.cast("binary"))


def _parse_hex_digits(hex_digest: Column, start: int, count: int) -> Column:
    return conv(substring(hex_digest, start, count), 16, 10).cast("bigint")


def _body_distance(left: Column, right: Column) -> Column:
    """Compare 16 packed buckets by counting the quartile boundaries between codes, penalizing opposite extremes."""

    def get_quartile_masks(codes: Column) -> list[Column]:
        high = shiftright(codes, 1).bitwiseAND(0x55555555)
        low = codes.bitwiseAND(0x55555555)
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    diff_masks = [
        a.bitwiseXOR(b)
        for a, b in zip(get_quartile_masks(left), get_quartile_masks(right))
    ]
    return sum(map(bit_count, diff_masks)) + (MAX_BUCKET_DISTANCE - 3) * bit_count(
        diff_masks[0].bitwiseAND(diff_masks[2])
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""
    header = [
        F.abs(_parse_hex_digits(left, *field) - _parse_hex_digits(right, *field))
        for field in ((1, 2), (3, 1), (4, 1))
    ]
    body = [
        _body_distance(
            _parse_hex_digits(left, pos, 8), _parse_hex_digits(right, pos, 8)
        )
        for pos in range(5, 5 + N_BUCKETS // 2, 8)
    ]
    total = sum(
        least(steps, lit(MAX_HEADER_STEPS)) for steps in header
    ) * HEADER_STEP_PENALTY + sum(body)
    return total.cast("int")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert the distance to a similarity from 0 to 1, where 1 means equal fingerprints."""
    return 1 - difference(left, right) / MAX_DISTANCE
