"""Numeric column functions shared by the rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy does.

    ``bround`` rounds the decimal text of the value, which differs from NumPy
    on values such as 1.015; scaling and ``rint`` matches it.
    """
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def is_unbounded(numerator: Column, denominator: Column) -> Column:
    """True when a ratio divides a non-zero number by zero."""
    return (denominator == 0) & (numerator != 0)


def is_undefined(numerator: Column, denominator: Column) -> Column:
    """True when a ratio is zero divided by zero."""
    return (denominator == 0) & (numerator == 0)


def relative_change(cur: Column, prev: Column) -> Column:
    """``|(prev - cur) / prev|`` in double arithmetic; null when ``prev`` is zero."""
    return F.abs(F.try_divide(prev - cur, prev))


def is_multiple_of(c: Column, m: float) -> Column:
    """Whether ``c`` is an exact multiple of ``m``."""
    return F.pmod(c, F.lit(float(m))) == 0


def exactly_one(a: Column, b: Column) -> Column:
    """Exclusive or of two non-null boolean columns."""
    return (a & ~b) | (~a & b)


def to_cents(c: Column) -> Column:
    """A double taken at two decimal places as an exact decimal."""
    return c.cast("decimal(20,2)")
