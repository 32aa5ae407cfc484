"""Feature binning for tree training. Trees only need each value's bin index, which fits in one byte."""

from __future__ import annotations

import math
from collections.abc import Container, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import vector_to_array

from tabwright.learning.categories import compute_category_codes
from tabwright.learning.examples import Examples, to_matrix
from tabwright.learning.matrices import build_matrix_blocks, get_scan_task_count
from tabwright.runtime import checkpointed

# A split is stored as a bitmask with one bit per bin.
MAX_BINS = 32
ROWS_PER_BLOCK = 1 << 16
CODES_PER_BUNDLE = 256
# Rows are transposed and binned in chunks small enough to fit in the CPU cache.
TURNED_AT_ONCE, BINNED_AT_ONCE = 1 << 7, 1 << 13
# As in Spark ML, bin edges are computed from a seeded sample of this many rows and then applied to all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities (sigmoid)."""
    return (1 + np.tanh(margin / 2)) / 2


def pick(values: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checking would cost more than the lookup itself."""
    return values.take(places.astype(np.intp, copy=False), axis, mode="wrap")


def _to_column_matrix(rows: np.ndarray) -> np.ndarray:
    columns = np.empty(rows.shape[::-1])
    for start in range(0, len(rows), TURNED_AT_ONCE):
        columns[:, start : start + TURNED_AT_ONCE] = rows[
            start : start + TURNED_AT_ONCE
        ].T
    return columns


class BinnedBlock(NamedTuple):
    """A block of training examples, one per row of ``bundles``. ``margin`` holds their accumulated log-odds."""

    place: tuple[int, int]
    label: np.ndarray
    bundles: np.ndarray
    margin: np.ndarray | float = 0.0


@dataclass(frozen=True, eq=False)
class Binning:
    """Upper bin ``edges``, one infinity-padded row per feature. Each run of one-hot columns counts as one feature."""

    run_lengths: Sequence[int]
    edges: np.ndarray

    @cached_property
    def n_bins(self) -> np.ndarray:
        """The number of bins per feature."""
        return (self.edges < np.inf).sum(axis=1) + 1

    @cached_property
    def bundles(self) -> list[list[int]]:
        """Groups of features whose bin indices pack into one byte, so that one histogram covers the whole group."""
        bundles = []
        for feature in np.argsort(-self.n_bins, kind="stable").tolist():
            candidates = (
                b
                for b in bundles
                if self.n_bins[[*b, feature]].prod() <= CODES_PER_BUNDLE and len(b) < 8
            )
            if bundle := next(candidates, None):
                bundle.append(feature)
            else:
                bundles.append([feature])
        return bundles

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to bin indices, with one output column per input row."""
        bins = np.empty((len(self.edges), len(features)), np.uint8)
        for start in range(0, len(features), BINNED_AT_ONCE):
            chunk = slice(start, start + BINNED_AT_ONCE)
            codes = compute_category_codes(
                _to_column_matrix(features[chunk]), self.run_lengths
            )
            for out, edges, last_bin, values in zip(
                bins[:, chunk], self.edges, self.n_bins - 1, codes, strict=True
            ):
                np.subtract(
                    int(last_bin),
                    (values <= edges[:last_bin, None]).view(np.uint8).sum(0, np.uint8),
                    out=out,
                )
        return bins

    def bundled(self, bins: np.ndarray) -> np.ndarray:
        """Pack bin indices into bundle codes, with one output row per column of ``bins``."""
        codes = np.zeros((len(self.bundles), bins.shape[1]), np.uint8)
        for bundle_codes, bundle in zip(codes, self.bundles):
            for feature in bundle:
                bundle_codes *= int(self.n_bins[feature])
                bundle_codes += bins[feature]
        return codes.T.copy()

    def unbundled(
        self, bundles: np.ndarray, selected_features: Container[int] | None = None
    ) -> np.ndarray:
        """Invert ``bundled``. If ``selected_features`` is given, rows for other features may be left uninitialised."""
        bins = np.empty((len(self.edges), len(bundles)), np.uint8)
        for codes, bundle in zip(bundles.T, self.bundles):
            if selected_features is None or any(
                feature in selected_features for feature in bundle
            ):
                quotient = codes.copy()
                for feature in reversed(bundle):
                    codes = quotient
                    quotient = quotient // int(self.n_bins[feature])
                    np.subtract(
                        codes, quotient * int(self.n_bins[feature]), out=bins[feature]
                    )
        return bins

    def block(
        self, block_id: tuple[int, int], label: np.ndarray, features: np.ndarray
    ) -> BinnedBlock:
        """Bin and bundle the rows into a block for tree training."""
        return BinnedBlock(block_id, label, self.bundled(self.bins(features)))

    def unbundlers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each bundle, its global bin indices and an indicator matrix mapping its codes to those bins."""
        mappings = []
        offsets = self.n_bins.cumsum() - self.n_bins
        for bundle in self.bundles:
            sizes = self.n_bins[bundle]
            bins_by_code = (
                np.indices(sizes).reshape(len(bundle), math.prod(sizes)).T
                + offsets[bundle]
            )
            global_bins = np.concatenate(
                [
                    offsets[feature] + np.arange(self.n_bins[feature])
                    for feature in sorted(bundle)
                ]
            )
            indicators = np.zeros((len(bins_by_code), len(global_bins)))
            np.put_along_axis(
                indicators, global_bins.searchsorted(bins_by_code), 1, axis=1
            )
            mappings.append((global_bins, indicators))
        return mappings


def _edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return all midpoints between distinct values if they fit ``max_bins``, else approximate equal-frequency edges."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edge_indices = []
    stride = counts.sum() / max_bins
    cumulative_counts = counts.cumsum().tolist()
    for i, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        target_count = stride * (len(edge_indices) + 1)
        if abs(current_count - target_count) < abs(next_count - target_count):
            edge_indices.append(i)
    return midpoints[edge_indices]


def _build_binned_blocks(
    whole: Examples,
    folds: Sequence[int],
    run_lengths: Sequence[int],
    max_bins: int,
    max_rows: int | None,
    seed: int,
) -> tuple[Binning, RDD]:
    examples = whole
    for fold in set(whole.folds) - set(folds):
        examples = examples.without_fold(fold)
    train_df = examples.copies(max_rows, seed)
    n_rows = min(examples.weight(), max_rows or examples.weight())
    sample = (
        train_df.sample(min(1.0, BIN_EDGE_SAMPLE_ROWS / n_rows), seed)
        .select(vector_to_array("features"))
        .toArrow()
    )
    codes = compute_category_codes(to_matrix(sample[0].combine_chunks()).T, run_lengths)
    edges = np.full((len(run_lengths), max_bins - 1), np.inf)
    for row, length, values in zip(edges, run_lengths, codes):
        feature_edges = (
            _edges(values, max_bins) if length == 1 else np.arange(length) + 0.5
        )
        row[: len(feature_edges)] = feature_edges
    binning = Binning(list(run_lengths), edges)
    blocks = build_matrix_blocks(train_df, "features", ROWS_PER_BLOCK, binning.block)
    n_tasks = get_scan_task_count(train_df.sparkSession, n_rows)
    repartitioned = (
        blocks.keyBy(lambda block: sum(block.place)).partitionBy(n_tasks, int).values()
    )
    return binning, checkpointed(train_df.sparkSession, repartitioned)


def get_binned_blocks(
    examples: Examples,
    max_bins: int,
    max_rows: int | None,
    seed: int,
    run_lengths: Sequence[int] | None = None,
    trees_at_once: int = 1,
) -> tuple[Binning, RDD]:
    """Return the binning and checkpointed blocks for the examples' ``copies``.

    Bin edges are computed from the examples' folds only. Fits with the same folds and settings share the blocks.
    """
    lengths = tuple(run_lengths or [1] * examples.width)
    binning, blocks = examples.shared(
        _build_binned_blocks, tuple(examples.folds), lengths, max_bins, max_rows, seed
    )
    # With fewer trees per scan, each task needs more rows to justify its scheduling overhead.
    effective_rows = (
        min(examples.weight(), max_rows or examples.weight())
        * (trees_at_once + 40)
        // 150
    )
    return binning, blocks.coalesce(
        get_scan_task_count(examples.rows.sparkSession, effective_rows)
    )
