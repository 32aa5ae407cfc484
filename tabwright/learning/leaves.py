"""Score Spark ML trees with custom leaf values.

Spark ML can report which leaf of each tree a row falls in. With one column of leaf values per candidate, a single pass
scores a row for many models that were never fitted separately, such as shallower forests or a booster's first rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat

from tabwright.learning.examples import to_list_array, to_matrix
from tabwright.runtime import ScratchTables, distribute_library
from tabwright.sources import files

LEAVES_COLUMN = "_leaves"
_OUTPUT_COLUMN_PARAMS = ("predictionCol", "probabilityCol", "rawPredictionCol")
# The subset of Spark ML's saved model schema that this module reads.
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int>"""


class EnsembleNodes(NamedTuple):
    """An ensemble's nodes, tree by tree in pre-order. ``left`` and ``right`` index these arrays; -1 marks a leaf."""

    tree: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_rows: np.ndarray
    gain: np.ndarray
    prediction: np.ndarray
    stats: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, ensemble: JavaModel) -> EnsembleNodes:
        """Collect the nodes from the saved model, as Python has no other access. They are no larger than the model."""
        with ScratchTables(spark) as scratch:
            ensemble.save(path := scratch.new_path())
            nodes_df = (
                spark.read.schema(_SAVED_NODE_SCHEMA)
                .parquet(files.join(path, "data"))
                .select("treeID", "nodeData.*")
            )
            table = nodes_df.toArrow().sort_by(
                [("treeID", "ascending"), ("id", "ascending")]
            )
        stats = to_matrix(table["impurityStats"].combine_chunks())
        tree_ids, node_ids, prediction, n_rows, gain, *children = (
            col.to_numpy() for col in table.drop_columns("impurityStats")
        )
        left, right = (
            np.where(child < 0, -1, np.arange(len(node_ids)) - node_ids + child)
            for child in children
        )
        return cls(tree_ids, left, right, n_rows, gain, prediction, stats)

    @property
    def is_leaf(self) -> np.ndarray:
        """Whether each node is a leaf."""
        return self.left < 0

    def roots(self) -> np.ndarray:
        """Return the index of each tree's root."""
        return np.flatnonzero(np.diff(self.tree, prepend=-1))

    def forks_by_depth(self, roots: np.ndarray | None = None) -> list[np.ndarray]:
        """Return the indices of the split nodes, level by level from the roots down."""
        levels = []
        level = self.roots() if roots is None else roots
        while len(split_nodes := level[self.left[level] >= 0]):
            levels.append(split_nodes)
            level = np.concatenate([self.left[split_nodes], self.right[split_nodes]])
        return levels

    def first_leaves(self) -> np.ndarray:
        """Return each tree's leaf offset: the number of leaves in all preceding trees."""
        return np.flatnonzero(np.diff(self.tree[self.is_leaf], prepend=-1))


def with_leaf_indices(df: DataFrame, ensembles: Sequence[JavaModel]) -> DataFrame:
    """Add ``LEAVES_COLUMN``, an array with the row's leaf index in each tree. Leaves are numbered left to right."""
    leaf_cols = [f"{LEAVES_COLUMN}_{index}" for index in range(len(ensembles))]
    for leaf_col, ensemble in zip(leaf_cols, ensembles):
        disabled_outputs = {
            ensemble.getParam(param): ""
            for param in _OUTPUT_COLUMN_PARAMS
            if ensemble.hasParam(param)
        }
        df = ensemble.transform(df, {**disabled_outputs, ensemble.leafCol: leaf_col})
    return df.withColumn(
        LEAVES_COLUMN, concat(*map(vector_to_array, leaf_cols)).cast("array<int>")
    ).drop(*leaf_cols)


def with_leaf_sums(
    df: DataFrame, leaf_offsets: np.ndarray, leaf_values: np.ndarray, output_col: str
) -> DataFrame:
    """Replace ``LEAVES_COLUMN`` with an array of ``leaf_values`` (one row per leaf) summed over the listed leaves."""
    distribute_library(df.sparkSession)

    def sum_leaf_values(leaves: pa.Array) -> pa.Array:
        totals = np.zeros((len(leaves), leaf_values.shape[1]))
        for offset, leaf_indices in zip(leaf_offsets, to_matrix(leaves).T, strict=True):
            totals += leaf_values[offset + leaf_indices]
        return to_list_array(totals)

    return df.withColumn(
        output_col, arrow_udf(sum_leaf_values, "array<double>")(LEAVES_COLUMN)
    ).drop(LEAVES_COLUMN)
