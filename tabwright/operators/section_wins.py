"""Per-section counts of concordant pairs, in which a positive row scores higher than a negative row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tabwright.operators.score_sections import (
    SectionBoundaries,
    iter_chunks,
    groups,
    get_group_key,
    keyed_schema,
    pack_segments,
    unpack_segments,
    with_group_key,
)

ROWS_PER_CHUNK = 1_000_000


def _sum_counts_by_score(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order and the summed ``counts`` for each."""
    order = np.argsort(scores)
    distinct_scores, offsets = np.unique(scores[order], return_index=True)
    return distinct_scores, np.add.reduceat(counts[order], offsets)


def section_wins(
    scored_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Return ``positives_at``, ``negatives_at`` and ``doubled_wins`` per group and ``section``.

    ``doubled_wins`` counts 2 per concordant pair and 1 per tied pair. Equal scores are pre-aggregated within
    each chunk to avoid skewed sections.
    """
    weighted_df = scored_df.select(
        *group_cols,
        expr("coalesce(double(score), double('-inf')) as score"),
        expr("target <=> 1 as _is_positive"),
        coalesce(weight, lit(0)).cast("bigint").alias("_weight"),
    )
    boundaries = SectionBoundaries.of(weighted_df, group_cols)

    def split_into_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ROWS_PER_CHUNK):
            for group in groups(chunk, group_cols):
                is_positive = group["_is_positive"].to_numpy()
                weights = group["_weight"].to_numpy()
                weights_by_class = np.column_stack(
                    [weights * is_positive, weights * ~is_positive]
                )
                scores, counts = _sum_counts_by_score(
                    group["score"].to_numpy(), weights_by_class
                )
                section_ids, offsets = np.unique(
                    boundaries.locate(get_group_key(group, group_cols), scores)[0],
                    return_index=True,
                )
                blocks = {
                    "section": section_ids,
                    "scores": pack_segments(scores, offsets),
                    "counts": pack_segments(counts, offsets),
                }
                yield from with_group_key(group, group_cols, blocks).to_batches()

    def count_concordant_pairs(blocks: pa.Table) -> pa.Table:
        counts = unpack_segments(blocks["counts"], np.int64).reshape(-1, 2)
        positives, negatives = _sum_counts_by_score(
            unpack_segments(blocks["scores"], np.float64), counts
        )[1].T
        n_positive = int(positives.sum())
        n_negative = int(negatives.sum())
        safe_dtype = np.int64 if n_positive * n_negative < 1 << 62 else object
        doubled_wins = int(
            positives.astype(safe_dtype)
            @ (2 * negatives.cumsum() - negatives).astype(safe_dtype)
        )
        totals = {
            "section": blocks["section"][:1],
            "positives_at": [n_positive],
            "negatives_at": [n_negative],
        }
        return with_group_key(
            blocks,
            group_cols,
            {**totals, "doubled_wins": pa.array([doubled_wins], pa.decimal128(37))},
        )

    blocks_df = weighted_df.mapInArrow(
        split_into_sections,
        keyed_schema(
            weighted_df, group_cols, "section bigint, scores binary, counts binary"
        ),
    )
    result_ddl = "section bigint, positives_at bigint, negatives_at bigint, doubled_wins decimal(37,0)"
    return blocks_df.groupBy(*group_cols, "section").applyInArrow(
        count_concordant_pairs, keyed_schema(weighted_df, group_cols, result_ddl)
    )
