"""Money arithmetic in exact decimals.

Prices are stored as ``DECIMAL(18,4)``: two-decimal list prices times the 1.02
uplift need four decimals, and decimal sums do not depend on how rows are
partitioned, unlike floating point.  Rounding is half up (away from zero) on
the *exact* value.

``F.avg`` and ``/`` on decimals round their quotient to a fixed scale first,
so rounding that quotient again to cents can be off by one cent when the
exact mean sits just below a half cent.  That needs groups of more than about
10^4 rows to happen at all, which is routine at warehouse scale, so means and
ratios here are rounded from the exact sum and count with integral division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
AMOUNT = DecimalType(38, 4)
CENTS = DecimalType(38, 2)

LOW_PRICE_LIMIT = Decimal("50")
LOW_PRICE_FACTOR = Decimal("1.02")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uplift_low_price(
    price: Column | str,
    below: Decimal = LOW_PRICE_LIMIT,
    factor: Decimal = LOW_PRICE_FACTOR,
) -> Column:
    """Multiply prices strictly below ``below`` by ``factor``, exactly.

    Zero is below the limit and stays zero; NULL stays NULL.  The factor must
    be a ``Decimal`` so that the column stays decimal (a float would turn it
    into a double).
    """
    p = _col(price)
    return F.when(p < F.lit(below), (p * F.lit(factor)).cast(MONEY)).otherwise(p.cast(MONEY))


def amount(col: Column | str) -> Column:
    """An unrounded money total as ``DECIMAL(38,4)``."""
    return _col(col).cast(AMOUNT)


def round_cents(col: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half up to ``scale`` decimals."""
    return F.round(_col(col).cast(AMOUNT), scale).cast(DecimalType(38, scale))


def _integral_div(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Computes ``floor((2 |n| 10^s + |d|) / (2 |d|))`` with integral division on
    exact decimals and restores the sign.  NULL when the denominator is zero
    or NULL.
    """
    n = _col(numerator).cast(AMOUNT)
    d = _col(denominator).cast(AMOUNT)
    factor = F.lit(Decimal(10) ** scale * 2)
    magnitude = _integral_div(F.abs(n) * factor + F.abs(d), F.abs(d) * F.lit(Decimal(2)))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    scaled = signed.cast(DecimalType(38, 0)) / F.lit(Decimal(10) ** scale)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(scaled).cast(DecimalType(38, scale))


def mean_half_up(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half up to ``scale`` decimals."""
    return ratio_half_up(total, _col(count).cast(DecimalType(20, 0)), scale)
