"""Arithmetic on measures that may be null, NaN or infinite.

Spark sorts NaN above every number, so ``NaN > 1000`` is true, and a single NaN makes a mean NaN.
These helpers convert such values to null, which comparisons and aggregates skip.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nanvl, pmod, when

# Well above the relative error of a computed mean, and far below any sensor's resolution.
FLOAT_TOLERANCE = 1e-13


def nan_to_null(measure: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(measure, lit(None).cast("double"))


def is_finite(measure: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(measure) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def exceeds_deviation(value: Column, mean: Column, max_deviation: Column) -> Column:
    """Return whether the value differs from the mean by strictly more than ``max_deviation``.

    Redelivered readings often put values exactly on the threshold: with 27 copies of one value and
    3 of another, the 3 are exactly three standard deviations from the mean. The tolerance keeps
    floating-point rounding from deciding these cases.
    """
    return F.abs(value - mean) > max_deviation + FLOAT_TOLERANCE * (
        F.abs(mean) + max_deviation
    )


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return coalesce(F.sum(values), lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
