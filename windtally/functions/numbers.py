"""Numeric expressions that follow the study's null-handling and rounding conventions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_SCALE = 1e8


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which marks a missing value, with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    # Modulo infinity preserves finite values and turns the rest into NaN. Unlike a comparison, it
    # references the value only once, so an expensive expression is not evaluated twice.
    return nan_to_null(value % math.inf)


def round_even(value: Column, places: int) -> Column:
    """Round half to even like NumPy, by scaling the double and rounding to the nearest integer.

    Spark's ``round`` and ``bround`` use the double's decimal representation and differ near ties.
    Negative zero is normalized to zero.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def round_total(value: Column, places: int) -> Column:
    """Round a distributed sum like ``round_even``, ignoring floating-point noise.

    The low-order bits of the sum depend on summation order. They are discarded first, so an
    exact tie always rounds to even regardless of partitioning.
    """
    scale = 10.0**places
    return F.rint(F.rint(value * scale * _NOISE_SCALE) / _NOISE_SCALE) / scale + 0.0


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return numerator / F.when(denominator > 0, denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def present_value(
    amount: Column, year: Column, start_year: Column | int, rate: float
) -> Column:
    """Discount an amount to the start year. Amounts in or before that year are unchanged."""
    return F.when(
        year > start_year, amount / F.pow(1.0 + rate, year - start_year)
    ).otherwise(amount)
