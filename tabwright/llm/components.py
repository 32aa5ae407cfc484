"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from tabwright.runtime import materialize_lookup_table, stored


def _aggregate_parent_bounds(edges_df: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        edges_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        )
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Given ``(left, right)`` edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves have no output row. Even long chains converge in a few iterations, each materialized to shared
    storage. Neighbours are only aggregated or joined, so a high-degree node's edges need not fit in one task's memory.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "parent"
    )
    edges_df = links_df.select(*endpoints)
    while True:
        edges_df = stored(edges_df.filter("node != parent").distinct())
        bounds_df = _aggregate_parent_bounds(edges_df)
        grandparents_df = bounds_df.select(
            col("node").alias("parent"), col("lowest").alias("grandparent")
        )
        ancestors_df = edges_df.join(grandparents_df, "parent", "left")
        if (
            bounds_df.filter("lowest != highest").isEmpty()
            and ancestors_df.filter("grandparent is not null").isEmpty()
        ):
            return edges_df.select("node", col("parent").alias("root"))
        # Large-star: redirect each edge to its parent's smallest parent. Small-star: connect each node and all its
        # parents to the smallest of those parents.
        edges_df = ancestors_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        with_bounds_df = edges_df.join(_aggregate_parent_bounds(edges_df), "node")
        edges_df = with_bounds_df.select(
            explode(array("node", "parent")).alias("node"),
            col("lowest").alias("parent"),
        )
