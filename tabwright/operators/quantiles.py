"""Exact quantiles in two scans, without sorting or shuffling the full table.

Spark's ``percentile`` holds all of a group's distinct values in one task. Here, the first scan uses a sketch to
bracket each quantile. The second counts the values below each bracket and ranks only the few inside it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    percentile_approx,
    stddev_samp,
    struct,
)
from pyspark.sql.types import StructType

from tabwright.functions.values import double_array
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import collect_bounded, create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_GROUPS = 10_000
MAX_VALUES_PER_TASK = 500_000

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. Brackets allow twice that on either side.
SKETCH_ACCURACY = 1_000
RANK_MARGIN = 2 / SKETCH_ACCURACY
BRACKET_FRACTION = 3 * RANK_MARGIN


class _Bracket(NamedTuple):
    """The value range to search for one quantile position within a group."""

    group: tuple
    bracket_no: int
    position: float
    n: int
    low: float = -math.inf
    high: float = math.inf


def summarize(
    values_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute n, mean, std, min_value, max_value and exact quantiles of the finite doubles in ``value`` per group.

    Quantile p is linearly interpolated at position p(n - 1) of the sorted values. The result is computed
    eagerly and has at most ``MAX_GROUPS`` rows, so it is safe to broadcast.
    """
    edges = [
        edge
        for p in quantiles.values()
        for edge in (max(p - RANK_MARGIN, 0), min(p + RANK_MARGIN, 1))
    ]
    approx_bounds = (
        percentile_approx("value", double_array(edges), SKETCH_ACCURACY)
        if edges
        else array()
    )
    stats_df = values_df.groupBy(*group_cols).agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        approx_bounds.alias("edges"),
    )
    group_stats = collect_bounded(
        stats_df.filter("n > 0"), MAX_GROUPS, "groups to summarize"
    )

    brackets = []
    for row in group_stats:
        for p, low, high in zip(quantiles.values(), row.edges[0::2], row.edges[1::2]):
            bracket = _Bracket(
                row[: len(group_cols)], len(brackets), p * (row.n - 1), row.n
            )
            # In a small group, the margin may not cover both values needed for interpolation.
            brackets.append(
                bracket
                if row.n < 2 * SKETCH_ACCURACY
                else bracket._replace(low=low, high=high)
            )
    results = iter(
        _interpolate(values_df, group_cols, brackets, max_values_per_task)
        if brackets
        else ()
    )

    schema = StructType(stats_df.schema.fields[:-1])
    for name in quantiles:
        schema.add(name, "double")
    return create_local_df(
        values_df.sparkSession,
        [(*row[:-1], *islice(results, len(quantiles))) for row in group_stats],
        schema,
    )


def _interpolate(
    values_df: DataFrame,
    group_cols: Sequence[str],
    brackets: Sequence[_Bracket],
    max_values_per_task: int,
) -> list[float]:
    """Interpolate at each bracket's position, ranking all values if the counts put a position outside its bracket."""
    keyed_df = values_df.select(struct(*group_cols).alias("group"), "value")
    fields = StructType.fromDDL(
        "bracket_no int, position double, n bigint, low double, high double"
    ).fields
    brackets_df = broadcast(
        create_local_df(
            values_df.sparkSession,
            brackets,
            StructType([keyed_df.schema["group"], *fields]),
        )
    )
    counts_df = (
        keyed_df.join(brackets_df, "group")
        .filter("value <= high")
        .groupBy(
            "bracket_no",
            "position",
            expr("if(value < low, double('-inf'), value)").alias("value"),
        )
        .count()
    )
    if max(bracket.n for bracket in brackets) * BRACKET_FRACTION <= max_values_per_task:
        ranked_df = counts_df.withColumn(
            "n_up_to",
            F.sum("count").over(Window.partitionBy("bracket_no").orderBy("value")),
        )
    else:
        ranked_df = running_totals(
            counts_df, ["bracket_no"], ["value"], {"n_up_to": col("count")}
        )
    neighbours_df = ranked_df.groupBy("bracket_no", "position").agg(
        expr("min(value) filter (where n_up_to > floor(position))"),
        expr("min(value) filter (where n_up_to > ceil(position))"),
    )
    rows = sorted(neighbours_df.collect())
    if len(rows) < len(brackets) or any(
        lower == -math.inf or upper is None for _, _, lower, upper in rows
    ):
        return _interpolate(
            values_df,
            group_cols,
            [bracket._replace(low=-math.inf, high=math.inf) for bracket in brackets],
            0,
        )
    return [
        lower if lower == upper else lower * (1 - position % 1) + upper * (position % 1)
        for _, position, lower, upper in rows
    ]
