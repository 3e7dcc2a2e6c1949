"""Exact money and rate arithmetic.

Money is summed as decimals, never as doubles, so totals do not depend on how
rows are partitioned.  Ratios are rounded half up exactly with integer
arithmetic: plain decimal division in Spark rounds once at an intermediate
scale, and rounding that result again can go the wrong way at an exact half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import MONEY, RATE, cents_to_sum

_INT = "decimal(38,0)"
# Below this, a total can be scaled and divided exactly, and holds no amount that was too large to read exactly.
LARGEST_TOTAL = Decimal(10) ** 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """a div b for integral a >= 0 and b > 0, computed exactly.

    a - a % b is a multiple of b, so the decimal division that follows has an
    integral result and involves no rounding.
    """
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - a % b) / b).cast(_INT)


def money_sum(exact: str | Column) -> Column:
    """The exact sum of amounts in cents; null if it has no amount or outgrows every decimal."""
    return F.try_sum(_col(exact))


def double_total(amount: str | Column) -> Column:
    """The sum of double amounts, exact before it becomes a double; totals too large for that are summed as doubles."""
    exact = money_sum(cents_to_sum(amount))
    return F.when(F.abs(exact) < F.lit(LARGEST_TOTAL), exact.cast("double")).otherwise(F.sum(_col(amount)))


def half_up_div(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` decimals.

    `numerator` is an exact decimal or integer, `denominator` a positive
    count.  Null when either side is null or the denominator is not positive.
    """
    num = _col(numerator)
    den = _col(denominator).cast(_INT)
    scaled = (num * F.lit(10**scale)).cast(_INT)
    quotient = _floor_div(F.abs(scaled) * 2 + den, den * 2)
    signed = F.when(scaled < 0, -quotient).otherwise(quotient)
    result = signed / F.lit(10**scale).cast(_INT)
    return F.when(den > 0, result.cast(f"decimal(38,{scale})"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to two decimals, as decimal(5,2)."""
    return half_up_div(_col(part).cast(_INT) * 100, whole, 2).cast(RATE)


def money_average(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half up to cents, as decimal(18,2); null if the total doesn't fit an exact division."""
    total = _col(total)
    return half_up_div(F.when(F.abs(total) < F.lit(LARGEST_TOTAL), total), count, 2).try_cast(MONEY)
