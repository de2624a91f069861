"""Numeric expressions that behave the same with and without ANSI mode."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and +/-infinity with null so that they never satisfy a comparison."""
    return when(is_finite(number), number)


def checked_cast(value: Column, data_type: str, name: str) -> Column:
    """Cast to ``data_type``, rounding half away from zero. Fail the job if a value does not fit."""
    message = concat(lit(f"{name} does not fit {data_type}: "), value.cast("string"))
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(message))
    )


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal like ``-12.50``. Return null for exponents, separators, padding or non-numeric text."""
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast(data_type))


def parse_digits(text: Column, data_type: str) -> Column:
    """Parse a digits-only string. Return null for anything else."""
    return when(text.rlike(r"\A\d+\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Return null for anything else."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from ``base`` to ``value``, or null if ``base`` is zero or null."""
    return safe_divide(value, base) - 1


def normal_critical_value(confidence_level: float) -> float:
    """Return the two-sided standard normal critical value, e.g. 1.959964 for a confidence level of 0.95."""
    return round(NormalDist().inv_cdf((1 + confidence_level) / 2), 6)
