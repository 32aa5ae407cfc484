"""Deterministic stratified holdout splits and cross-validation folds.

Rows are ordered by a seeded hash of their key, so assignments are independent of input order and
partitioning, and are stable across task retries. Keys must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, shiftright, xxhash64

from tabwright.operators.running_totals import running_totals
from tabwright.runtime import get_shuffle_partitions

SEED = 42
SECTIONS_PER_TASK = 8
_TEMP_COLUMNS = ("_draw", "_turn", "_turn_all")


def _shuffle_within_classes(
    frame: DataFrame, key: str, target: str, seed: int
) -> DataFrame:
    """Add a pseudorandom 1-based row number within each class (``_turn``) and the class size (``_turn_all``)."""
    hashed_df = frame.withColumn("_draw", xxhash64(lit(seed), key))
    # Hashes are uniform, so their leading bits split even the largest class into evenly sized, ordered sections.
    prefix_bits = (
        SECTIONS_PER_TASK * get_shuffle_partitions(frame.sparkSession)
    ).bit_length()
    section_expr = shiftright("_draw", 64 - prefix_bits)
    return running_totals(
        hashed_df, [target], ["_draw", key], {"_turn": lit(1)}, section_expr
    )


def stratified_split(
    frame: DataFrame,
    key: str,
    target: str = "target",
    holdout_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_holdout`` flag that is true for ``holdout_share`` of each class, rounded to the nearest row."""
    is_holdout = col("_turn") <= floor(col("_turn_all") * holdout_share + 0.5)
    shuffled_df = _shuffle_within_classes(frame, key, target, seed)
    return shuffled_df.withColumn("is_holdout", is_holdout).drop(*_TEMP_COLUMNS)


def stratified_folds(
    frame: DataFrame,
    key: str,
    target: str = "target",
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    fold = ((col("_turn") - 1) % n_folds).cast("int")
    return (
        _shuffle_within_classes(frame, key, target, seed)
        .withColumn("fold", fold)
        .drop(*_TEMP_COLUMNS)
    )
