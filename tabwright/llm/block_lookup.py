"""Map the keys in large text blocks to ids using a lookup table of any size.

The most frequent keys (the head) are broadcast. Any remaining keys (the tail) are resolved with a join, once per
distinct key in each block. This keeps hot keys out of the join and avoids skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tabwright.llm.batches import Columns, map_batches

MISSING_ID = -1

Block = Mapping[str, pa.Scalar]


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of a block table as a mapping from column name to Arrow scalar."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def _fill_ids(
    ids: np.ndarray, keys: pa.Array, lookup_keys: pa.Array, lookup_ids: np.ndarray
) -> np.ndarray:
    """Fill ``ids`` in place for matching keys. Hashing ``keys`` and probing with ``lookup_keys`` is the faster order."""
    indices = pc.index_in(lookup_keys, keys)
    ids[indices.drop_null().to_numpy()] = lookup_ids[
        indices.is_valid().to_numpy(zero_copy_only=False)
    ]
    return ids


def map_with_ids(
    blocks_df: DataFrame,
    get_keys: Callable[[Block], pa.DictionaryArray],
    lookup_df: DataFrame,
    func: Callable[[Block, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the ids of its keys. Null and unmatched keys get ``MISSING_ID``.

    ``blocks_df`` must be materialized and have a unique ``block_no``. ``lookup_df`` must have ``key``, ``id`` and
    ``in_head`` columns. The caller is responsible for keeping the head small enough to broadcast.
    """
    head_table = lookup_df.filter("in_head").select("key", "id").toArrow()
    sc = blocks_df.sparkSession.sparkContext
    head_broadcast = sc.broadcast(
        (head_table["key"].combine_chunks(), head_table["id"].to_numpy())
    )

    def lookup_head_ids(keys: pa.Array) -> np.ndarray:
        return _fill_ids(np.full(len(keys), MISSING_ID), keys, *head_broadcast.value)

    def find_unmatched_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            keys = get_keys(block).dictionary
            keys = keys.filter(lookup_head_ids(keys) == MISSING_ID)
            yield np.full(len(keys), block["block_no"].as_py()), keys

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            keys = get_keys(block)
            ids = lookup_head_ids(keys.dictionary)
            if "answers" in block and block["answers"].is_valid:
                tail_keys, tail_ids = block["answers"].values.flatten()
                _fill_ids(ids, keys.dictionary, tail_keys, tail_ids.to_numpy())
            yield func(
                block, np.append(ids, MISSING_ID)[keys.indices.fill_null(-1).to_numpy()]
            )

    tail_df = lookup_df.filter("not in_head").select("key", "id")
    if not tail_df.isEmpty():
        unmatched_df = map_batches(
            blocks_df,
            find_unmatched_keys,
            f"block_no bigint, key {dict(tail_df.dtypes)['key']}",
        )
        matches_agg = collect_list(struct("key", "id")).alias("answers")
        tail_matches_df = (
            unmatched_df.join(tail_df, "key").groupBy("block_no").agg(matches_agg)
        )
        blocks_df = blocks_df.join(tail_matches_df.hint("merge"), "block_no", "left")
    return map_batches(blocks_df, process_partition, schema)
