"""Expressions over dense vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Return whether a vector has exactly ``dimension`` finite, non-null values that are not all zero."""
    # array_contains returns true if it finds NaN, and null if there is no NaN but an element is null.
    has_no_missing = ~array_contains(vector, lit(float("nan")).cast("float"))
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(vector) == dimension) & has_no_missing & ~max_abs.isin(0.0, float("inf"))
    )


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm, accumulated in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt)


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once per row rather than per element."""
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda x, d: x / d)
