"""Python-compatible formatting of doubles, for consumers that match on the exact string."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    when,
)


def shortest_text(number: Column) -> Column:
    """Format a number as a round-trippable string, e.g. ``1001.0``, ``-0.0005`` or ``1e+16``."""
    # The JVM produces the same digits but switches to scientific notation sooner, e.g. -5.0E-4.
    text = number.cast("string")
    magnitude = F.abs(number)
    mantissa = regexp_replace(substring_index(text, "E", 1), r"\.0$", "")
    exponent = format_string("e%+03d", substring_index(text, "E", -1).try_cast("int"))
    fixed_point = text.try_cast("decimal(38,21)").cast("string")
    return (
        when(magnitude == math.inf, _format_infinity(number))
        .when(~text.contains("E"), text)
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            regexp_replace(fixed_point, r"(?<=\d)0+$", ""),
        )
        .otherwise(concat(mantissa, exponent))
    )


def two_decimals(number: Column) -> Column:
    """Format a number to two decimal places, e.g. ``6.00``, rounding its exact binary value."""
    fixed_point = call_function("format_number", number, lit("0.00"))
    return when(F.abs(number) == math.inf, _format_infinity(number)).otherwise(
        fixed_point
    )


def _format_infinity(number: Column) -> Column:
    return when(number > 0, "inf").otherwise("-inf")
