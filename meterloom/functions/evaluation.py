"""Helpers that prevent repeated evaluation or optimizer inlining of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap the named columns in an optimizer barrier for use in ``select``.

    Catalyst would otherwise inline their expressions into every downstream filter and join key.
    A single-row generator prevents this while still supporting code generation.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
