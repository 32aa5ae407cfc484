"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tabwright.runtime import broadcast_if_small, materialize, get_shuffle_partitions


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    section_expr: Column | None = None,
) -> DataFrame:
    """Add an inclusive running total (``<name>``) and a group total (``<name>_all``) for each measure.

    A plain window would sort each group in a single task. Instead, groups are split into sections (contiguous
    ranges) that are summed in parallel, and each section is then offset by the totals of the preceding ones.

    Pass ``section_expr`` if you have an expression that increases with ``order_cols`` and splits rows evenly.
    Otherwise, sections come from Spark's range partitioning, which is checkpointed because it relies on sampling.
    Rows that tie on ``order_cols`` share a section, so pre-aggregate repeated values to avoid skew.
    """
    if section_expr is None:
        range_partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
        df = materialize(
            range_partitioned_df.withColumn("_section", spark_partition_id())
        )
        # There are only as many sections as tasks, so hash partitioning would distribute them unevenly.
        sectioned_df = df.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_section"
        )
    else:
        sectioned_df = df = df.withColumn("_section", section_expr)

    group_window = Window.partitionBy(lit(0), *group_cols).orderBy("_section")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null struct fields compare equal, so joining on a struct is null-safe for the group keys.
    join_key = struct(*group_cols, "_section").alias("_part")
    offsets_df = (
        df.groupBy(*group_cols, "_section")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            join_key,
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
                for name in measures
            ],
            *[F.sum(name).over(total_window).alias(f"{name}_all") for name in measures],
        )
    )

    running_window = (
        Window.partitionBy("_section", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sectioned_df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
        )
        .select("*", join_key)
        .join(broadcast_if_small(offsets_df), "_part")
        .withColumns({name: col(name) + col(f"_{name}") for name in measures})
        .drop("_part", "_section", *[f"_{name}" for name in measures])
    )
