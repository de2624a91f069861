"""Helpers that prevent repeated evaluation of expensive expressions.

When the optimizer pushes a filter below a projection, it inlines the projected expression at every reference
in the predicate. That is fine for arithmetic but very expensive for parsing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Intended for ``withColumn``."""
    return explode(array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a single expression that evaluates ``value`` only once."""
    return transform(array(value), func)[0]
