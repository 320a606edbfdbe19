"""Sums and means of doubles that do not depend on the order of addition.

Doubles added up in another order differ in their last digits, so the same
lines taken in one run, in several, or after a lost task would give slightly
different figures. Here ordinary amounts are added as decimals with
:data:`SCALE` places, which is exact in any order. Amounts outside
:data:`SMALLEST` to :data:`LARGEST` (other than 0), infinities and NaN do not
fit those places and are added beside them as doubles.

A sum can be kept in two parts, to be added to later (:func:`partial_sum`,
:func:`merged_parts`, :func:`merged_sum`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 12
SMALLEST, LARGEST = 1e-3, 1e12
#: The type of a partial sum: up to 10^10 amounts of the largest size fit its decimal.
PARTS_TYPE = f"struct<near:decimal(34,{SCALE}),far:double>"


def _parts(amount: Column) -> tuple[Column, Column]:
    fits = (amount == 0) | F.abs(amount).between(SMALLEST, LARGEST)
    near = F.sum(F.when(fits, amount.try_cast(f"decimal(25,{SCALE})")))
    return near, F.sum(F.when(~fits, amount))


def _whole(near: Column, far: Column) -> Column:
    near = near.cast("double")
    return F.coalesce(near + far, near, far)


def exact_sum(name: str) -> Column:
    """The sum of a column of doubles; null if all are null."""
    return _whole(*_parts(F.col(name)))


def exact_mean(name: str) -> Column:
    """The mean of a column of doubles; null if all are null."""
    return F.try_divide(exact_sum(name), F.count(name))


def partial_sum(name: str) -> Column:
    """The sum as a struct of type :data:`PARTS_TYPE`."""
    near, far = _parts(F.col(name))
    return F.struct(near.cast(f"decimal(34,{SCALE})").alias("near"), far.alias("far"))


def merged_parts(name: str) -> Column:
    """The sum of a column of partial sums, again as a struct of type :data:`PARTS_TYPE`."""
    near = F.sum(f"{name}.near").cast(f"decimal(34,{SCALE})")
    return F.struct(near.alias("near"), F.sum(f"{name}.far").alias("far"))


def merged_sum(name: str) -> Column:
    """The sum of a column of partial sums, as a double."""
    return _whole(F.sum(f"{name}.near"), F.sum(f"{name}.far"))
