"""Distributed training and scoring of forests whose trees grow with the data and do not fit on one machine.

Full scans grow only the top of each tree. The rows that reach its subtree roots are then shuffled by subtree group
(``bunch``), and a single task grows each group's subtrees to completion. The subtrees are stored in a table. Scoring
shuffles rows to their subtrees in the same way, and a second shuffle aggregates the votes for each row.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tabwright.learning.bins import Binning, BinnedBlock, pick
from tabwright.learning.branch_growth import grow_subtrees
from tabwright.learning.cuts import (
    PruningRule,
    positive_class_fractions,
    find_pruned_leaves,
)
from tabwright.learning.examples import to_list_array
from tabwright.learning.matrices import batch_by_size, rebatch, warm_up_allocator
from tabwright.learning.routing import SPLIT_DTYPE, Router, traverse_tree
from tabwright.learning.tree_growth import (
    COUNTED_AT_ONCE,
    TOP_TREE_DEPTH,
    TreeGrower,
    Tree,
)
from tabwright.learning.tree_sums import bin_features
from tabwright.runtime import distribute_library

# Nodes with more rows than this stay in the top tree, regardless of depth.
MAX_BRANCH_ROWS = 1 << 19
ROWS_PER_BUNCH = 60_000
SHUFFLED_ROWS_PER_TASK = 3_000_000
SENT_AT_ONCE = 1 << 16
# Votes are scaled to integers so that their sum is order-independent. Class fractions of up to 22 rows are exact.
VOTE_SCALE = 16 * math.lcm(*range(1, 23))
_SUBTREES_TYPE = (
    "struct<root_depths: array<int>, depth: int, n_bytes: bigint, nodes: binary>"
)

CheckpointFn = Callable[[DataFrame], DataFrame]


class TopTree(NamedTuple):
    """The upper levels of a tree, down to its subtree roots.

    ``bunches`` holds each node's subtree group ID, or -1 if the node is not a subtree root. ``votes`` has one column
    per pruning rule and is zero where the vote comes from the subtree instead.
    """

    forks: np.ndarray
    depth: int
    bunches: np.ndarray
    votes: np.ndarray


def _serialize_subtrees(tree: Tree, root_depths: np.ndarray) -> tuple:
    """Serialize a subtree group into a tuple matching ``_SUBTREES_TYPE``."""
    columns = [
        tree.forks["feature"],
        tree.forks["right_bins"],
        tree.n_rows,
        tree.residual + tree.n_rows / 2,
    ]
    # Most bytes are zero, so grouping them by significance (byte shuffling) improves compression.
    byte_planes = np.array(columns, "<u4").view(np.uint8).reshape(-1, 4).T.copy()
    return (
        root_depths.tolist(),
        tree.depth,
        byte_planes.size,
        pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
    )


def _deserialize_subtrees(
    root_depths: Sequence[int], depth: int, n_bytes: int, nodes: bytes
) -> tuple[Tree, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(nodes, n_bytes, "zstd"), np.uint8
    ).reshape(4, -1)
    feature, right_bins, n_rows, n_positive = (
        np.stack(byte_planes, axis=1).view("<u4").reshape(4, -1)
    )
    splits = np.zeros(len(feature), SPLIT_DTYPE)
    parents = np.flatnonzero(right_bins)
    splits["feature"], splits["right_bins"], splits["left"] = (
        feature,
        right_bins,
        np.arange(len(splits)),
    )
    splits["left"][parents] = len(root_depths) + 2 * np.arange(len(parents))
    return Tree(splits, n_rows.astype(int), n_positive - n_rows / 2, depth), np.array(
        root_depths
    )


def _row_dtype(binning: Binning, *fields: tuple[str, str]) -> np.dtype:
    return np.dtype([("bundles", f"V{len(binning.bundles)}"), ("root", "<u2"), *fields])


def _bins_by_row(binning: Binning, rows: np.ndarray) -> np.ndarray:
    return binning.unbundled(
        rows.view(np.uint8).reshape(len(rows), -1)[:, : len(binning.bundles)]
    ).T.copy()


def _serialize_rows_by_group(
    row_dtype: np.dtype,
    bunches: np.ndarray,
    root_idx: np.ndarray,
    bundles: np.ndarray,
    rows: np.ndarray,
    **fields: np.ndarray,
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(group_id, serialized_rows)`` for each subtree group that receives rows.

    ``root_idx`` is the subtree root each row reached. ``bunches`` is the group ID of every root, in ascending order.
    """
    order = root_idx.astype(np.min_scalar_type(len(bunches))).argsort(kind="stable")
    root_idx = pick(root_idx, order)
    records = np.empty(len(order), row_dtype)
    records["bundles"] = (
        pick(bundles, pick(rows, order), 0).view(row_dtype["bundles"]).ravel()
    )
    records["root"] = pick(
        np.arange(len(bunches)) - bunches.searchsorted(bunches), root_idx
    )
    for name, values in fields.items():
        records[name] = pick(values, order)
    group_ids, first_roots = np.unique(bunches, return_index=True)
    chunks = np.split(
        records.view(np.uint8),
        root_idx.searchsorted(first_roots[1:]) * row_dtype.itemsize,
    )
    return (
        (group_id, chunk.tobytes())
        for group_id, chunk in zip(group_ids.tolist(), chunks)
        if len(chunk)
    )


@contextmanager
def _shuffle_and_sort(items: RDD, n_rows: int) -> Iterator[RDD]:
    """Repartition and sort ``((partition_key, sort_key), payload)`` pairs. Delete the shuffle files on exit."""
    cores = items.context.defaultParallelism
    n_tasks = cores * max(1, math.ceil(n_rows / cores / SHUFFLED_ROWS_PER_TASK))
    shuffled_rdd = items.repartitionAndSortWithinPartitions(
        n_tasks, lambda key: key[0] + key[0] // n_tasks
    )
    try:
        yield shuffled_rdd
    finally:
        shuffled_rdd.cleanShuffleDependencies()


@contextmanager
def _broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.unpersist()


def _group_by_partition_key(
    items: Iterable[tuple],
) -> Iterator[tuple[int, Iterator[tuple[int, bytes]]]]:
    for partition_key, group in groupby(items, lambda item: item[0][0]):
        yield partition_key, ((sort_key, payload) for (_, sort_key), payload in group)


def _sum_feature_gains(tree: Tree, is_split: np.ndarray, width: int) -> np.ndarray:
    return np.bincount(
        tree.forks["feature"], tree.gains() * tree.n_rows * is_split, width
    )


def _group_subtree_roots(
    grower: TreeGrower, trees: Sequence[Tree], seeds: Sequence[int]
) -> tuple[list[np.ndarray], list[tuple]]:
    """Return each tree's group IDs (``TopTree.bunches``), and the random keys and depths of each group's roots."""
    groups_by_tree, roots_by_group = [], []
    for tree, seed in zip(trees, seeds):
        nodes, depths = tree.nodes(), np.zeros(len(tree.forks), int)
        for depth, parents in enumerate(nodes.forks_by_depth(), 1):
            depths[nodes.left[parents]] = depths[nodes.right[parents]] = depth
        is_splittable = grower.can_split(tree.n_rows, tree.residual, depths)
        roots = np.flatnonzero(
            is_splittable & grower.leaves_for_later(tree.n_rows, depths)
        )
        row_offsets = tree.n_rows[roots].cumsum() - tree.n_rows[roots]
        _, starts, local_group_ids = np.unique(
            row_offsets // ROWS_PER_BUNCH, return_index=True, return_inverse=True
        )
        groups_by_tree.append(np.full(len(depths), -1))
        groups_by_tree[-1][roots] = len(roots_by_group) + local_group_ids
        keys = np.random.SFC64(seed).random_raw(len(depths))
        roots_by_group += [
            (keys[group_roots], depths[group_roots])
            for group_roots in np.split(roots, starts)[1:]
        ]
    return groups_by_tree, roots_by_group


def complete_trees(
    spark: SparkSession,
    grower: TreeGrower,
    blocks: RDD,
    trees: dict[int, Tree],
    cuts: Sequence[PruningRule],
    store: CheckpointFn,
) -> tuple[list[TopTree], DataFrame, np.ndarray]:
    """Finish growing ``trees``, keyed by seed, which ``grower`` has partially grown on ``blocks``.

    Return the top trees, the checkpointed ``(bunch, branches)`` table, and each tree's impurity decrease per feature.
    """
    binning = grower.binning
    seeds = list(trees)
    partial_trees = list(trees.values())
    groups_by_tree, roots_by_group = _group_subtree_roots(grower, partial_trees, seeds)
    row_dtype = _row_dtype(binning, ("label", "u1"), ("times", "u1"))
    width = len(binning.edges)
    rules_with_full_tree = [*cuts, PruningRule(grower.max_depth, 0)]

    def route_to_subtrees(partition: Iterable[BinnedBlock]) -> Iterator[tuple]:
        router, tree_groups, _ = broadcast.value
        for batch in batch_by_size(
            partition, lambda block: len(block.label), COUNTED_AT_ONCE
        ):
            bundles, label = np.concatenate([b.bundles for b in batch]), np.concatenate(
                [b.label for b in batch]
            )
            for seed, group_ids, route in zip(
                seeds, tree_groups, router.routes(binning.unbundled(bundles))
            ):
                rows, root_idx, counts = grower.drawn_rows(
                    batch, seed, route, roots := np.flatnonzero(group_ids >= 0)
                )
                fields = {
                    "label": pick(label, rows),
                    "times": np.broadcast_to(counts, rows.shape),
                }
                yield from (
                    ((group_id, 0), payload)
                    for group_id, payload in _serialize_rows_by_group(
                        row_dtype, group_ids[roots], root_idx, bundles, rows, **fields
                    )
                )

    def grow_subtree_groups(partition: Iterable[tuple]) -> Iterator[tuple]:
        warm_up_allocator()
        for group_id, payloads in _group_by_partition_key(partition):
            sampled_rows, (keys, depths) = (
                np.frombuffer(b"".join(payload for _, payload in payloads), row_dtype),
                broadcast.value[2][group_id],
            )
            tree = grow_subtrees(
                grower, keys, depths, _bins_by_row(binning, sampled_rows), sampled_rows
            )
            is_split = (
                find_pruned_leaves(tree.nodes(), rules_with_full_tree, depths) < 0
            )
            summary = is_split[: len(keys)], _sum_feature_gains(
                tree, is_split[:, -1], width
            )
            yield group_id, _serialize_subtrees(tree, depths), pickle.dumps(summary)

    with (
        _broadcast(
            spark,
            (
                Router((tree.forks, tree.depth) for tree in partial_trees),
                groups_by_tree,
                roots_by_group,
            ),
        ) as broadcast,
        _shuffle_and_sort(
            blocks.mapPartitions(route_to_subtrees),
            sum(int(tree.n_rows[0]) for tree in partial_trees),
        ) as shuffled_rdd,
    ):
        schema = f"bunch bigint, branches {_SUBTREES_TYPE}, summary binary"
        subtrees_df = store(
            spark.createDataFrame(
                shuffled_rdd.mapPartitions(grow_subtree_groups), schema
            )
        )

    summaries = dict(subtrees_df.select("bunch", "summary").collect())
    top_trees = []
    gains = np.zeros((len(partial_trees), width))
    for tree, group_ids, tree_gains in zip(partial_trees, groups_by_tree, gains):
        nodes = tree.nodes()
        has_subtree = np.zeros((len(group_ids), len(rules_with_full_tree)), bool)
        for group_id in np.unique(group_ids[group_ids >= 0]).tolist():
            has_subtree[group_ids == group_id], subtree_gains = pickle.loads(
                summaries[group_id]
            )
            tree_gains += subtree_gains
        pruned_leaves = find_pruned_leaves(
            nodes, rules_with_full_tree, goes_on=has_subtree
        )
        tree_gains += _sum_feature_gains(tree, pruned_leaves[:, -1] < 0, width)
        top_trees.append(
            TopTree(
                tree.forks,
                tree.depth,
                group_ids,
                positive_class_fractions(nodes)[pruned_leaves[:, :-1]],
            )
        )
    return top_trees, subtrees_df, gains


def build_keyed_blocks(rows: DataFrame, key: str, binning: Binning) -> DataFrame:
    """Bin rows with a unique integer ``key`` and pack them into blocks. Checkpoint the result before ``sum_votes``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, SENT_AT_ONCE):
            keys = batch[0].to_numpy().astype("<i8")
            bundles = binning.bundled(bin_features(binning, batch[1]))
            yield pa.record_batch(
                {"keys": [keys.tobytes()], "bundles": [bundles.tobytes()]}
            )

    distribute_library(rows.sparkSession)
    blocks = rows.select(key, "features").mapInArrow(
        pack_blocks, "keys binary, bundles binary"
    )
    # Add the partition ID so that the first blocks of different partitions are shuffled to different tasks.
    return blocks.select(
        (monotonically_increasing_id() + spark_partition_id()).alias("block_no"), "*"
    )


def sum_votes(
    blocks: DataFrame,
    binning: Binning,
    top_trees: Sequence[TopTree],
    branches: DataFrame,
    cuts: Sequence[PruningRule],
    store: CheckpointFn,
) -> DataFrame:
    """Sum the trees' votes for each row in ``blocks``, the output of ``build_keyed_blocks``.

    Return a checkpointed ``(key, votes)`` table with one total per pruning rule.
    """
    spark = blocks.sparkSession
    row_dtype = _row_dtype(binning, ("row", "<u2"))
    n_bundles = len(binning.bundles)
    n_shuffled = (
        (blocks.selectExpr("sum(length(bundles))").first()[0] or 0)
        // n_bundles
        * len(top_trees)
    )
    deep_rule_indices = [
        rule_idx
        for rule_idx, rule in enumerate(cuts)
        if rule.max_depth > TOP_TREE_DEPTH
    ]

    def route_to_subtrees(partition: Iterable[tuple]) -> Iterator[tuple]:
        router, trees = broadcast.value
        for block_no, _, bundle_bytes in partition:
            bundles = np.frombuffer(bundle_bytes, np.uint8).reshape(-1, n_bundles)
            for top_tree, route in zip(
                trees, router.routes(binning.unbundled(bundles))
            ):
                is_subtree_root = top_tree.bunches >= 0
                root_idx = route.lookup(is_subtree_root * is_subtree_root.cumsum() - 1)
                rows = np.flatnonzero(root_idx >= 0)
                payloads = _serialize_rows_by_group(
                    row_dtype,
                    top_tree.bunches[is_subtree_root],
                    pick(root_idx, rows),
                    bundles,
                    rows,
                    row=rows,
                )
                yield from (
                    ((group_id, block_no), payload) for group_id, payload in payloads
                )

    def compute_subtree_votes(partition: Iterable[tuple]) -> Iterator[tuple]:
        for _, payloads in _group_by_partition_key(partition):
            tree, depths = _deserialize_subtrees(*next(payloads)[1])
            nodes = tree.nodes()
            pruned_leaves = find_pruned_leaves(
                nodes, [cuts[rule_idx] for rule_idx in deep_rule_indices], depths
            )
            scaled_votes = np.rint(positive_class_fractions(nodes) * VOTE_SCALE).astype(
                "<u4"
            )
            # If a subtree is pruned to its root, the top tree supplies the vote.
            scaled_votes[: len(depths)] = 0
            for batch in batch_by_size(
                payloads, lambda item: len(item[1]), SENT_AT_ONCE * row_dtype.itemsize
            ):
                rows = np.frombuffer(
                    b"".join(payload for _, payload in batch), row_dtype
                )
                end = 0
                leaves = traverse_tree(
                    tree.forks,
                    tree.depth,
                    _bins_by_row(binning, rows).T,
                    node=rows["root"],
                )
                votes = scaled_votes.take(pick(pruned_leaves, leaves, 0))
                for block_no, payload in batch:
                    block_slice = slice(
                        end, end := end + len(payload) // row_dtype.itemsize
                    )
                    yield (block_no, 0), (
                        rows["row"][block_slice].copy().tobytes(),
                        votes[block_slice].tobytes(),
                    )

    def aggregate_votes(partition: Iterable[tuple]) -> Iterator[tuple]:
        router, trees = broadcast.value
        for _, payloads in _group_by_partition_key(partition):
            keys, bundle_bytes = next(payloads)[1]
            routes = router.routes(
                binning.unbundled(
                    np.frombuffer(bundle_bytes, np.uint8).reshape(-1, n_bundles)
                )
            )
            totals = sum(
                route.lookup(np.rint(top_tree.votes * VOTE_SCALE))
                for top_tree, route in zip(trees, routes)
            ).T.copy()
            for _, (rows, votes) in payloads:
                rows = np.frombuffer(rows, "<u2").astype(np.intp)
                for rule_idx, rule_votes in zip(
                    deep_rule_indices,
                    np.frombuffer(votes, "<u4").reshape(len(rows), -1).T,
                ):
                    np.add.at(totals[rule_idx], rows, rule_votes.astype(float))
            yield keys, (totals.T / VOTE_SCALE).astype("<f8").tobytes()

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            keys = np.frombuffer(block["keys"], "<i8")
            votes = np.frombuffer(block["votes"], "<f8")
            yield pa.record_batch(
                {"key": keys, "votes": to_list_array(votes.reshape(len(keys), -1))}
            )

    # A sort key of -1 puts each subtree group or block ahead of the records shuffled to it.
    subtrees_rdd = branches.select("bunch", "branches").rdd.map(
        lambda row: ((row[0], -1), tuple(row[1]))
    )
    blocks_rdd = blocks.rdd.map(lambda row: ((row[0], -1), row[1:]))
    with (
        _broadcast(
            spark, (Router(top_tree[:2] for top_tree in top_trees), top_trees)
        ) as broadcast,
        _shuffle_and_sort(
            subtrees_rdd.union(blocks.rdd.mapPartitions(route_to_subtrees)), n_shuffled
        ) as by_group_rdd,
        _shuffle_and_sort(
            blocks_rdd.union(by_group_rdd.mapPartitions(compute_subtree_votes)),
            n_shuffled,
        ) as by_block_rdd,
    ):
        totals_df = spark.createDataFrame(
            by_block_rdd.mapPartitions(aggregate_votes), "keys binary, votes binary"
        )
        return store(
            totals_df.mapInArrow(unpack_blocks, "key bigint, votes array<double>")
        )
