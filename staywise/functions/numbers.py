"""Numeric expressions that handle edge cases differently from Spark's built-in functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-9
_MICROS_PER_DAY = 86_400_000_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def round_half_even(value: Column, digits: int) -> Column:
    """Round in double arithmetic to match NumPy; ``bround`` uses the decimal representation instead."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.round(midnight_micros / _MICROS_PER_DAY).cast("int"))
