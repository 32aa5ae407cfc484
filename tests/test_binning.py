"""Test feature binning."""

import tracemalloc

import numpy as np

from tabwright.learning.bins import ROWS_PER_BLOCK, Binning


def test_binning_does_not_copy_entire_block():
    rng = np.random.default_rng(1)
    n_rows = ROWS_PER_BLOCK + 5
    numeric = rng.choice(
        [-np.inf, -1.0, -0.5, 0.0, 2.0, 3.0, np.inf, np.nan], (n_rows, 2)
    )
    indicators = rng.choice([0.0, 0.0, 1.0, 2.0], (n_rows, 3))
    edges = np.array([[-1, 0, 2], [np.inf] * 3, [0.5, 1.5, 2.5]])
    features = np.column_stack([numeric, indicators])
    tracemalloc.start()
    try:
        bins = Binning([1, 1, 3], edges).bins(features)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    indicator_bins = ((indicators == 1).argmax(axis=1) + 1) * (indicators == 1).any(
        axis=1
    )
    assert np.array_equal(
        bins, [edges[0].searchsorted(numeric[:, 0]), np.zeros(n_rows), indicator_bins]
    )
    assert peak_bytes < features.nbytes / 2
