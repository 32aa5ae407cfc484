"""Schema-agnostic preprocessing steps: imputation, categorical encoding, scaling and feature assembly.

Each step is a Spark ML estimator or transformer. Fitting aggregates a few statistics; the fitted step is a
projection that inlines them as literals, so it needs no shuffle and supports streaming.

These differ from Spark ML's built-in stages, whose imputer uses an approximate median, whose scaler uses the
sample standard deviation, and whose encoder orders categories by frequency and drops the last.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, NumericType

from tabwright.functions.values import (
    column,
    double_array,
    double_literal,
    finite,
    is_finite_sql,
    quoted,
)
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import columns_of_type, unpivot_finite_values, unpivot
from tabwright.runtime import collect_bounded, run_concurrently

# Each category adds an element to every row's feature array, which takes 8 MB per row at this limit.
MAX_LEVELS = 1_000_000


class TransformerStep(Transformer):
    """A transformer whose entire state is held in JSON-serializable dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class EstimatorStep(Estimator):
    """An estimator, configured by dataclass fields, whose ``fit`` returns a ``TransformerStep``."""

    def __post_init__(self) -> None:
        super().__init__()


def _null_if_non_finite(df: DataFrame, name: str) -> Column:
    is_numeric = isinstance(df.schema[name].dataType, NumericType)
    return finite(name) if is_numeric else column(name)


@dataclass(eq=False)
class ImputerModel(TransformerStep):
    """Impute nulls and, in numeric columns, non-finite values. Numeric columns are cast to double."""

    fills: Mapping[str, float | str | None]
    dropped: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed = {
            name: coalesce(_null_if_non_finite(df, name), lit(fill))
            for name, fill in self.fills.items()
        }
        return df.withColumns(imputed).drop(*self.dropped)


@dataclass(eq=False)
class Imputer(EstimatorStep):
    """Compute each column's fill value: its median, its mode (the smallest on a tie) or a constant.

    Medians are exact unless ``rank_error`` is set, in which case they are approximated to save a scan. A column
    with no valid values stays null, or is dropped if ``drop_empty`` is set.
    """

    medians: Sequence[str] = ()
    modes: Sequence[str] = ()
    constants: Mapping[str, float | str] = field(default_factory=dict)
    rank_error: float | None = None
    drop_empty: bool = False

    def _fit(self, df: DataFrame) -> ImputerModel:
        jobs = [
            partial(self._medians, df),
            *[partial(self._mode, df, name) for name in self.modes],
        ]
        medians, *modes = run_concurrently(df.sparkSession, operator.call, jobs)
        fills = {
            **{name: medians.get(name) for name in self.medians},
            **dict(zip(self.modes, modes)),
            **self.constants,
        }
        return ImputerModel(
            fills,
            [name for name, fill in fills.items() if fill is None and self.drop_empty],
        )

    def _medians(self, df: DataFrame) -> dict[str, float]:
        if not self.medians:
            return {}
        values = unpivot_finite_values(df, self.medians)
        if self.rank_error is None:
            summary = summarize(values, ["column_name"], {"median": 0.5})
        else:
            approx_median = percentile_approx("value", 0.5, round(1 / self.rank_error))
            summary = values.groupBy("column_name").agg(approx_median.alias("median"))
        return {row.column_name: row.median for row in summary.collect()}

    @staticmethod
    def _mode(df: DataFrame, name: str) -> float | str | None:
        counts = (
            df.select(_null_if_non_finite(df, name).alias("value"))
            .na.drop()
            .groupBy("value")
            .count()
        )
        mode_row = counts.orderBy(desc("count"), "value").first()
        return mode_row.value if mode_row else None


@dataclass(eq=False)
class CategoryEncoderModel(TransformerStep):
    """Replace each column in ``levels`` with a one-hot array, placed after the other columns.

    Unknown values encode as all zeros. If ``shares`` gives each category's relative training frequency, the elements
    are standardised. Using an array instead of a column per category avoids case-insensitive name collisions.
    """

    levels: Mapping[str, Sequence[str | None]]
    shares: Mapping[str, Sequence[float]] | None = None

    def labels(self, name: str) -> list[str]:
        """Return the feature names for an encoded column."""
        return [
            f"{name}_{'<null>' if level is None else level}"
            for level in self.levels[name]
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_cols = [
            expr(quoted(name)) for name in df.columns if name not in self.levels
        ]
        return df.select(
            *passthrough_cols,
            *[self._elements(name).alias(name) for name in self.levels],
        )

    def _elements(self, name: str) -> Column:
        def encode_bit(bit: int) -> Column:
            if self.shares is None:
                return double_array([bit] * len(self.levels[name]))
            return double_array(
                (bit - freq) / (math.sqrt(freq * (1 - freq)) or 1)
                for freq in self.shares[name]
            )

        # The lambda also makes Spark split the generated code for this wide projection. Whole-stage codegen would
        # produce a single method too large for the JVM to optimise, which runs several times slower.
        return transform(
            lit(list(self.levels[name])).cast("array<string>"),
            lambda level, i: when(
                column(name).eqNullSafe(level), encode_bit(1)[i]
            ).otherwise(encode_bit(0)[i]),
        )


@dataclass(eq=False)
class CategoryEncoder(EstimatorStep):
    """Fit a one-hot encoder on string columns, with categories in code-point order.

    By default every category gets an indicator, including null if present. ``drop_first`` omits both the first
    category and null. ``scale_where`` is a SQL predicate that selects the rows used to standardise the indicators.
    """

    columns: Sequence[str]
    drop_first: bool = False
    scale_where: str | None = None
    max_levels: int = MAX_LEVELS

    def _fit(self, df: DataFrame) -> CategoryEncoderModel:
        flagged = df.withColumn("_is_counted", expr(self.scale_where or "false"))
        unpivoted = unpivot(
            flagged, {name: column(name) for name in self.columns}, keep=["_is_counted"]
        )
        counts_df = unpivoted.groupBy("column_name", "value").agg(
            count_if("_is_counted")
        )
        counts = {name: {} for name in self.columns}
        for name, value, count in collect_bounded(
            counts_df, self.max_levels, f"levels in {', '.join(self.columns)}"
        ):
            counts[name][value] = count

        levels, frequencies = {}, {}
        for name, value_counts in counts.items():
            non_null, n_rows = sorted(
                value for value in value_counts if value is not None
            ), sum(value_counts.values())
            levels[name] = (
                non_null[1:]
                if self.drop_first
                else non_null + [None] * (None in value_counts)
            )
            frequencies[name] = [
                value_counts[level] / max(n_rows, 1) for level in levels[name]
            ]
        return CategoryEncoderModel(levels, frequencies if self.scale_where else None)


@dataclass(eq=False)
class ScalerModel(TransformerStep):
    """Scale columns to (value - mean) / stddev. Missing values and columns without fitted statistics become null."""

    moments: Mapping[str, Sequence[float] | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_scaling_sql(name: str) -> str:
            if self.moments[name] is None:
                return "double(null)"
            mean, stddev = map(double_literal, self.moments[name])
            return f"({is_finite_sql(name)} - {mean}) / {stddev}"

        return df.withColumns(
            {name: expr(build_scaling_sql(name)) for name in self.moments}
        )


@dataclass(eq=False)
class Scaler(EstimatorStep):
    """Compute the mean and population standard deviation (1 if it is 0) of each numeric column's finite values.

    All numeric columns not in ``exclude`` are scaled. ``fit_where`` is a SQL predicate that selects the training
    rows, keeping test or holdout rows out of the statistics.
    """

    exclude: Sequence[str] = ()
    fit_where: str = "true"

    def _fit(self, df: DataFrame) -> ScalerModel:
        numeric_cols = columns_of_type(df, NumericType, self.exclude)
        values = unpivot_finite_values(df.filter(self.fit_where), numeric_cols)
        rows = (
            values.groupBy("column_name")
            .agg(avg("value"), stddev_pop("value"))
            .collect()
        )
        moments = {name: (mean, stddev or 1.0) for name, mean, stddev in rows}
        return ScalerModel({name: moments.get(name) for name in numeric_cols})


@dataclass(eq=False)
class SelectColumns(TransformerStep):
    """Select any passthrough (``carried``) columns present in the input, followed by ``columns`` in order."""

    columns: Sequence[str]
    carried: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        names = [*(name for name in self.carried if name in df.columns), *self.columns]
        return df.selectExpr(*map(quoted, names))


@dataclass(eq=False)
class AssemblerModel(TransformerStep):
    """Replace the given numeric or numeric array columns with a single ``features`` array of doubles."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        array_cols = columns_of_type(df, ArrayType)
        concat_args = []
        for is_array, names in groupby(
            self.columns, key=lambda name: name in array_cols
        ):
            columns_sql = ", ".join(
                quoted(name) if is_array else f"double({quoted(name)})"
                for name in names
            )
            concat_args.append(columns_sql if is_array else f"array({columns_sql})")
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.columns
        ]
        return df.selectExpr(
            *passthrough_cols, f"concat({', '.join(concat_args)}) as features"
        )


@dataclass(eq=False)
class Assembler(EstimatorStep):
    """Record the feature columns and their order, using every column not in ``exclude``."""

    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> AssemblerModel:
        return AssemblerModel([name for name in df.columns if name not in self.exclude])
