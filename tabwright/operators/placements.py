"""DeLong placement values for every pair of models, computed on the rows that both have scored.

Each model's scores are sorted once, regardless of the number of pairs. A row's rank is twice the number of
opposite-class rows with a lower score, plus one per tie. A row has one rank per paired model, counting only the rows
that model also scored. Ranks are then shuffled back to the row's source chunk and combined across models.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
)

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

RANKS_PER_CHUNK = 1 << 22
_PARTITION_KEYS = ("model_no", "section", "part")
_SUM_COLUMNS = ("ranks_a", "ranks_b", "gaps", "squared_gaps")


def rank_sums(rows: DataFrame, by: Sequence[str], n_models: int) -> DataFrame:
    """Count rows and sum ranks, rank differences and their squares per chunk, model pair ``a < b`` and ``target``.

    ``rows`` must have ``target`` and ``scores``, and must be a stored table so that every read yields the same chunks.
    """
    exploded = rows.select(*by, posexplode("scores").alias("model_no", "score")).filter(
        "score is not null"
    )
    blocks = _blocks(
        rows, by, n_models, SectionBoundaries.of(exploded, [*by, "model_no"])
    )
    return _aggregate_ranks(_ranked(blocks, by, n_models), by, n_models)


def _unpack_flags(blocks: pa.Table, n_models: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the blocks' flags into each row's class label and a mask of the models that scored it."""
    bits = np.unpackbits(
        unpack_segments(blocks["flags"], np.uint8).reshape(-1, n_models // 8 + 1),
        axis=1,
        count=n_models + 1,
    )
    return bits[:, 0], bits[:, 1:]


def _blocks(
    rows: DataFrame, by: Sequence[str], n_models: int, boundaries: SectionBoundaries
) -> DataFrame:
    """Pack rows into one block per chunk, model, section and salt (``part``). Only heavily tied scores are salted."""

    def build_model_blocks(
        chunk: pa.Table, model_index: int, scores: np.ndarray, flags: np.ndarray
    ) -> pa.Table:
        row_indices = np.flatnonzero(flags[:, 1 + model_index])
        section, n_boundaries = boundaries.locate(
            (*get_group_key(chunk, by), model_index), scores[row_indices]
        )
        salt = chunk["row_no"].to_numpy()[row_indices] % np.maximum(n_boundaries, 1)
        order = np.lexsort((salt, section))
        row_indices = row_indices[order]
        section = section[order]
        salt = salt[order]
        starts = np.flatnonzero(
            np.diff(section, prepend=-1) | np.diff(salt, prepend=-1)
        )
        is_positive = flags[row_indices, :1]
        is_scored = flags[row_indices, 1:]
        counts = np.add.reduceat(
            np.hstack([is_scored & ~is_positive, is_scored & is_positive]),
            starts,
            dtype=np.int64,
        )
        columns = {
            "model_no": np.full(len(starts), model_index),
            "section": section[starts],
            "part": salt[starts],
            "chunk": np.full(len(starts), chunk["row_no"][0].as_py()),
            "places": pack_segments(row_indices.astype(np.int32), starts),
            "flags": pack_segments(np.packbits(flags[row_indices], axis=1), starts),
            "scores": pack_segments(scores[row_indices], starts),
            "counts": list(counts),
        }
        return with_group_key(chunk, by, columns)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ungrouped_chunk in iter_chunks(
            batches, max(1, RANKS_PER_CHUNK // max(1, n_models) ** 2)
        ):
            for chunk in groups(ungrouped_chunk, by):
                values, shape = chunk["scores"].combine_chunks().flatten(), (
                    len(chunk),
                    n_models,
                )
                scores, is_scored = (
                    array.to_numpy(False).reshape(shape)
                    for array in (values, values.is_valid())
                )
                flags = np.column_stack([chunk["target"].to_numpy() == 1, is_scored])
                for model_index in np.flatnonzero(is_scored.any(axis=0)).tolist():
                    yield from build_model_blocks(
                        chunk, model_index, scores[:, model_index], flags
                    ).to_batches()

    schema = """model_no bigint, section bigint, part bigint, chunk bigint,
        places binary, flags binary, scores binary, counts array<bigint>"""
    with_row_ids = rows.withColumn("row_no", monotonically_increasing_id())
    return with_row_ids.mapInArrow(split_into_blocks, keyed_schema(rows, by, schema))


def _compute_rank_offsets(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the offsets that convert partition-local ranks to global ranks, per class and paired model."""
    cells = blocks.select(
        *by, *_PARTITION_KEYS, posexplode("counts").alias("cell", "n")
    )
    totals = cells.groupBy(*by, *_PARTITION_KEYS, "cell").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(*by, "model_no", "cell").orderBy("section")
    offset = (
        2 * F.sum("n").over(window)
        - F.sum("n").over(window.rangeBetween(0, 0))
        - col("n")
    )
    ordered_offsets = array_sort(collect_list(struct("cell", "offset")))["offset"]
    return (
        totals.withColumn("offset", offset)
        .groupBy(*by, *_PARTITION_KEYS)
        .agg(ordered_offsets.alias("offsets"))
    )


def _ranked(blocks: DataFrame, by: Sequence[str], n_models: int) -> DataFrame:
    """Replace each block's scores with partition-local ``ranks`` and attach the partition's ``offsets``."""

    def rank_partition(partition: pa.Table, offsets_table: pa.Table) -> pa.Table:
        unique_scores, score_indices = np.unique(
            unpack_segments(partition["scores"], np.float64), return_inverse=True
        )
        target, is_scored = _unpack_flags(partition, n_models)
        cells = 2 * score_indices + target
        ranks = np.empty(is_scored.shape, np.uint32)
        for paired_model in range(n_models):
            counts = np.bincount(
                cells, is_scored[:, paired_model], 2 * len(unique_scores)
            ).reshape(-1, 2)
            ranks[:, paired_model] = (2 * counts.cumsum(axis=0) - counts).ravel()[
                cells ^ 1
            ]
        block_sizes = [
            len(packed_indices) // 4
            for packed_indices in partition["places"].to_pylist()
        ]
        columns = {
            **{
                name: partition[name]
                for name in ("model_no", "chunk", "places", "flags")
            },
            "ranks": pack_segments(ranks, np.cumsum([0, *block_sizes[:-1]])),
            "offsets": offsets_table["offsets"].take(
                np.zeros(len(partition), np.int64)
            ),
        }
        return with_group_key(partition, by, columns)

    schema = "model_no bigint, chunk bigint, places binary, flags binary, ranks binary, offsets array<bigint>"
    cogrouped = (
        blocks.drop("counts")
        .groupBy(*by, *_PARTITION_KEYS)
        .cogroup(_compute_rank_offsets(blocks, by).groupBy(*by, *_PARTITION_KEYS))
    )
    return cogrouped.applyInArrow(rank_partition, keyed_schema(blocks, by, schema))


def _aggregate_ranks(
    ranked_blocks: DataFrame, by: Sequence[str], n_models: int
) -> DataFrame:
    def aggregate_chunk(chunk: pa.Table) -> pa.Table:
        row_indices, (labels, is_scored) = unpack_segments(
            chunk["places"], np.int32
        ), _unpack_flags(chunk, n_models)
        block_indices = np.repeat(
            np.arange(len(chunk)),
            [len(block) // 4 for block in chunk["places"].to_pylist()],
        )
        offsets = (
            chunk["offsets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunk), 2, n_models)
        )
        global_ranks = (
            unpack_segments(chunk["ranks"], np.uint32).reshape(-1, n_models)
            + offsets[block_indices, 1 - labels]
        )
        ranks = np.full((n_models, n_models, row_indices.max() + 1), -1)
        target = np.zeros(row_indices.max() + 1, np.uint8)
        ranks[chunk["model_no"].to_numpy()[block_indices], :, row_indices] = np.where(
            is_scored, global_ranks, -1
        )
        target[row_indices] = labels

        keys, sums = [], []
        for (a, b), label in product(combinations(range(n_models), 2), (0, 1)):
            mask = (ranks[a, b] >= 0) & (target == label)
            ranks_a = ranks[a, b, mask].astype(float)
            ranks_b = ranks[b, a, mask].astype(float)
            keys.append((a, b, label, len(ranks_a)))
            sums.append(
                (
                    ranks_a.sum(),
                    ranks_b.sum(),
                    (ranks_a - ranks_b).sum(),
                    ((ranks_a - ranks_b) ** 2).sum(),
                )
            )
        values = (
            *np.array(keys, np.int64).reshape(-1, 4).T,
            *np.array(sums, float).reshape(-1, 4).T,
        )
        return with_group_key(
            chunk, by, dict(zip(("a", "b", "target", "n", *_SUM_COLUMNS), values))
        )

    schema = f"a bigint, b bigint, target bigint, n bigint, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"
    return ranked_blocks.groupBy(*by, "chunk").applyInArrow(
        aggregate_chunk, keyed_schema(ranked_blocks, by, schema)
    )
