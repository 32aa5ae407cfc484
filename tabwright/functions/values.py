"""Expressions for missing values, lookups and literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    floor,
    isnan,
    least,
    lit,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def double_literal(number: float) -> str:
    """Return a SQL literal that round-trips to exactly this double."""
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def double_array(numbers: Iterable[float]) -> Column:
    """Build a literal array of doubles in a single JVM call instead of one call per element."""
    return expr(
        f"cast(array({', '.join(map(double_literal, numbers))}) as array<double>)"
    )


def is_finite_sql(name: str) -> str:
    """Return the SQL expression for ``finite``: the value as a double if it is finite, otherwise null."""
    number = f"double({quoted(name)})"
    # Spark orders NaN above infinity, so one comparison rejects both.
    return f"if(abs({number}) < double('inf'), {number}, null)"


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return expr(is_finite_sql(name))


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in a floating-point column. Other types pass through unchanged."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return when(~isnan(column(field.name)), column(field.name))
    return column(field.name)


def lookup(
    value: Column, codes: Mapping[str, float], default: float | None = None
) -> Column:
    """Map ``value`` to its code, returning ``default`` for null and unmapped values."""
    code_map = create_map(*[lit(item) for pair in codes.items() for item in pair])
    code = try_element_at(code_map, value)
    return code if default is None else coalesce(code, lit(default))


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip values to ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return a non-null value's zero-based bin index. ``high`` falls in the last bin; a zero-width range has one bin."""
    bin_index = floor(try_divide((value - low) * n_bins, high - low))
    return least(coalesce(bin_index, lit(0)), n_bins - 1)


def multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two counts exactly as decimals, since the product can overflow 64 bits on a large table."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def is_probability(score: Column) -> Column:
    """Check whether ``score`` is in [0, 1]. Returns false for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)
