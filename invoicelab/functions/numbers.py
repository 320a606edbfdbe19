"""Numeric coercion of text cells.

Quantities and prices arrive as text. Only plain decimal numbers count:
``'1,000'``, ``'£5'``, ``'1d'``, ``'0x1p3'``, ``'NaN'`` and ``'inf'`` are not
numbers, and a value that overflows to infinity (``'1e999'``) is rejected too,
so no NaN or infinity ever reaches a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point (at least one digit),
# optional exponent. Java regex; \A and \z anchor the whole value.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def finite(col: Column) -> Column:
    """Null out NaN and +/- infinity of a double column."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def to_number(col: Column) -> Column:
    """Text to a finite double; anything outside the number grammar becomes null."""
    return finite(F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double")))


def to_customer_id(col: Column) -> Column:
    """Text to a 64-bit integer id when it is an integral number ('17850.0' -> 17850).

    Fractional or non-numeric ids become null; rows are never dropped for it.
    The exact decimal value decides integrality and the range, so large ids do
    not lose digits through a double.
    """
    as_double = to_number(col)
    as_decimal = col.try_cast("decimal(38,18)")
    integral = (
        as_double.isNotNull()
        & (as_double == F.floor(as_double))
        & as_decimal.isNotNull()
        & ((as_decimal % 1) == 0)
        & as_decimal.between(F.lit(_LONG_MIN), F.lit(_LONG_MAX))
    )
    return F.when(integral, as_decimal.try_cast("bigint"))
