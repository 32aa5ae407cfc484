"""Check that bitmask routing matches tree traversal and that blocks store bins without duplication."""

import pickle

import numpy as np
import pytest

from tabwright.learning.bins import Binning
from tabwright.learning.routing import SPLIT_DTYPE, MASKED_LEVELS, Router, traverse_tree


def generate_random_tree(rng, depth):
    splits, level_nodes = [[0, 0, 0]], [0]
    for _ in range(depth):
        parents, level_nodes = [
            node for node in level_nodes if len(level_nodes) < 3 or rng.random() < 0.7
        ], []
        for node in parents:
            splits[node] = [rng.integers(4), rng.integers(1, 1 << 32), len(splits)]
            level_nodes += [len(splits), len(splits) + 1]
            splits += [[0, 0, child] for child in level_nodes[-2:]]
    return np.array(list(map(tuple, splits)), SPLIT_DTYPE), depth


def walk(splits, row):
    node = 0
    while right_bins := int(splits["right_bins"][node]):
        node = splits["left"][node] + (
            right_bins >> int(row[splits["feature"][node]]) & 1
        )
    return node


@pytest.mark.parametrize("n_rows", [1, 64, 203])
def test_routing_matches_reference_tree_traversal(n_rows):
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(32, size=(4, n_rows), dtype=np.uint8)
    trees = [
        generate_random_tree(rng, depth)
        for depth in (0, 1, 4, MASKED_LEVELS, MASKED_LEVELS + 3)
    ]
    for (splits, depth), route in zip(trees, Router(trees).routes(bins), strict=True):
        expected = [walk(splits, row) for row in bins.T]
        nodes = np.arange(len(splits))
        assert (
            list(route.lookup(nodes))
            == list(traverse_tree(splits, depth, np.asfortranarray(bins)))
            == expected
        )
        assert list(route.lookup(nodes, np.arange(0, n_rows, 3))) == expected[::3]


def test_block_packs_eight_indicators_per_byte_and_round_trips_bins():
    bin_counts = np.array([32, 5, 1, *[2] * 64])
    binning = Binning(
        [1] * len(bin_counts),
        np.where(np.arange(31) < bin_counts[:, None] - 1, np.arange(31) + 0.5, np.inf),
    )
    features = np.random.default_rng(1).integers(
        bin_counts, size=(5000, len(bin_counts))
    )
    block = binning.block(
        (0, 0), np.zeros(len(features), np.int8), features.astype(float)
    )
    assert len(pickle.dumps(block)) < 11 * len(features)
    assert np.array_equal(binning.unbundled(block.bundles), features.T)
