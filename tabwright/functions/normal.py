"""Column expressions for the normal distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, least, log, sqrt

from tabwright.functions.values import double_literal

# Numerator and denominator coefficients, highest power first, of the three rational functions in
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _rational_function_sql(x: str, coefficients: Sequence[Sequence[float]]) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coefficient: f"({acc} * {x} + {coefficient})",
            map(double_literal, polynomial),
        )
        for polynomial in coefficients
    )
    return f"({numerator} / {denominator})"


def with_normal_quantile(
    df: DataFrame, output_col: str, probability: Column
) -> DataFrame:
    """Add the standard normal quantile (inverse CDF) of a probability in (0, 1), accurate to about 16 digits.

    The polynomial arguments are stored in temporary columns so that each is evaluated once per row.
    """
    quantile = expr(
        f"""
        case when abs(_offset) <= 0.425D then _offset * {_rational_function_sql("_square", _CENTRAL_COEFFICIENTS)}
             when _depth <= 5 then sign(_offset) * {_rational_function_sql("(_depth - 1.6D)", _TAIL_COEFFICIENTS)}
             else sign(_offset) * {_rational_function_sql("(_depth - 5D)", _FAR_TAIL_COEFFICIENTS)} end"""
    )
    offset = probability - 0.5
    temp_columns = {
        "_offset": offset,
        "_square": 0.180625 - offset * offset,
        "_depth": sqrt(-log(least(probability, 1 - probability))),
    }
    return (
        df.withColumns(temp_columns)
        .withColumn(output_col, quantile)
        .drop(*temp_columns)
    )


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal probability density at ``x``."""
    z = (x - mean) / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))
