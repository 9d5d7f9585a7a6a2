"""Exact money arithmetic on columns.

Prices are compared at exact cent boundaries (a 5% markdown must be caught at
exactly 5%), so sums and ratios run on 64-bit integers: amounts become
micro-units (1e-6 of a currency unit), and every rounding is an integer
division rounded half away from zero.  Doubles appear only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
MICROS_PER_CENT = 10_000


def to_micros(amount: Column) -> Column:
    """Exact micro-units of a numeric or numeric-text amount (NULL stays NULL)."""
    return (amount.cast("decimal(24,6)") * F.lit(MICROS_PER_UNIT)).cast("long")


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator, denominator)


def div_round_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to an integer, ties away from zero.

    NULL when the denominator is 0 or NULL.
    """
    a = F.abs(numerator)
    b = F.abs(denominator)
    magnitude = int_div(a * 2 + b, b * 2)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(denominator != 0,
                  F.when(negative, -magnitude).otherwise(magnitude))


def micros_to_cents(micros: Column) -> Column:
    """Round micro-units to whole cents, half away from zero."""
    return div_round_half_away(micros, F.lit(MICROS_PER_CENT))


def cents_to_amount(cents: Column) -> Column:
    """Cents as a double amount (the nearest double to the exact value)."""
    return cents.cast("double") / F.lit(100.0)


def round_amount(micros: Column) -> Column:
    """A micro-unit sum rounded to 2 places, as a double."""
    return cents_to_amount(micros_to_cents(micros))


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs are integers of the same unit; NULL on a zero denominator.
    """
    scale = 10 ** places
    return (div_round_half_away(numerator * F.lit(scale), denominator).cast("double")
            / F.lit(float(scale)))


def clean_currency(text: Column) -> Column:
    """Money text such as ``$1,234.50`` or ``-$3.49`` without ``$`` and ``,``."""
    return F.translate(text, "$,", "")


def parse_amount(text: Column) -> Column:
    """Numeric text as a double; NULL when it is not a finite number."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
