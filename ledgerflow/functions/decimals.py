"""Exact money arithmetic and ratio rounding.

Money is ``decimal(12,2)`` at the source, sums are ``decimal(18,2)`` and rates,
commissions and means are ``decimal(18,4)``. Ratios are computed with integer
arithmetic so that rounding half away from zero is exact: a plain decimal
division would first round the quotient to Spark's result scale and could
round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
RATE = DecimalType(18, 4)

# Inputs to a ratio are brought to this many decimal places before they are
# turned into integers; money has 2 and rates have 4, counts have 0.
_INPUT_SCALE = 4


def dec(value: str | int) -> Column:
    """A decimal literal with its natural precision and scale."""
    return F.lit(Decimal(str(value)))


def money(col: Column | str) -> Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def amount_sum(col: Column | str) -> Column:
    """Exact sum of a money column, as ``decimal(18,2)``."""
    return F.sum(col).cast(AMOUNT)


def _scaled_integer(col: Column) -> Column:
    scaled = col.cast(DecimalType(30, _INPUT_SCALE)) * F.lit(10 ** _INPUT_SCALE).cast(DecimalType(5, 0))
    return scaled.cast(DecimalType(38, 0))


def ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    NULL when the denominator is 0 or NULL (or the numerator is NULL).
    """
    n = _scaled_integer(numerator)
    d = _scaled_integer(denominator)
    factor = F.lit(2 * 10 ** places).cast(DecimalType(12, 0))
    top = F.abs(n) * factor + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(DecimalType(1, 0))
    quotient = F.call_function("div", top, bottom).cast(DecimalType(38, 0))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-places))
    result = (signed * unit).cast(DecimalType(18, places))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(DecimalType(18, places))).otherwise(result)


def ratio0(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """:func:`ratio`, with NULL turned into 0."""
    return F.coalesce(ratio(numerator, denominator, places), F.lit(Decimal(0)).cast(DecimalType(18, places)))


def exact_mean(col: Column, places: int = 4) -> Column:
    """Aggregate: unweighted mean of non-NULL values, rounded half away from zero.

    NULL over no (non-NULL) rows.
    """
    total = F.sum(col.cast(DecimalType(30, _INPUT_SCALE)))
    return ratio(total, F.count(col), places)
