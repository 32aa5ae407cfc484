"""Prune fully grown classification trees, evaluating several pruning rules at once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabwright.learning.bins import pick
from tabwright.learning.leaves import EnsembleNodes


class PruningRule(NamedTuple):
    """Pruning limits: a node becomes a leaf at ``max_depth`` or if it has fewer than ``min_split_rows`` rows."""

    max_depth: int
    min_split_rows: int


def find_pruned_leaves(
    nodes: EnsembleNodes,
    rules: Sequence[PruningRule],
    root_depths: np.ndarray | None = None,
    goes_on: np.ndarray | None = None,
) -> np.ndarray:
    """Return, per node and rule, the leaf after pruning (the node or an ancestor), or -1 if the node still splits.

    If ``root_depths`` is given, the first ``len(root_depths)`` nodes are subtree roots at those depths. ``goes_on`` is
    a mask, per node and rule, of the leaves that continue into a subtree.
    """
    roots = nodes.roots() if root_depths is None else np.arange(len(root_depths))
    levels = nodes.forks_by_depth(roots)
    depths = np.zeros(len(nodes.left), int)
    depths[roots] = 0 if root_depths is None else root_depths
    for parents in levels:
        depths[nodes.left[parents]] = depths[nodes.right[parents]] = depths[parents] + 1
    is_leaf = nodes.is_leaf if goes_on is None else nodes.is_leaf & ~goes_on.T
    max_depth, min_split_rows = np.array(rules).T[:, :, None]
    is_terminal = (
        is_leaf | (depths >= max_depth) | (nodes.n_rows < min_split_rows)
    ).T.copy()
    for parents in reversed(levels):
        # Match Spark ML, which prunes a split whose two leaves predict the same class.
        same_class = parents[
            nodes.prediction[nodes.left[parents]]
            == nodes.prediction[nodes.right[parents]]
        ]
        is_terminal[same_class] |= pick(is_terminal, nodes.left[same_class], 0) & pick(
            is_terminal, nodes.right[same_class], 0
        )
    pruned_leaves = (
        is_terminal
        * np.repeat(
            np.arange(1, len(is_terminal) + 1, dtype=np.int32), len(rules)
        ).reshape(is_terminal.shape)
        - 1
    )
    for parents in levels:
        ancestor_leaves = pick(pruned_leaves, parents, 0)
        for children in (nodes.left[parents], nodes.right[parents]):
            pruned_leaves[children] = ancestor_leaves + (ancestor_leaves < 0) * (
                pick(pruned_leaves, children, 0) + 1
            )
    return pruned_leaves


def positive_class_fractions(nodes: EnsembleNodes) -> np.ndarray:
    """Return each node's positive class fraction, plus a trailing zero for index -1 from ``find_pruned_leaves``."""
    return np.append(sum(nodes.stats.T[1:]) / np.maximum(sum(nodes.stats.T), 1), 0)
