"""Exact-decimal money: rounding, truncation, fees and the courier tiers.

All arithmetic stays in `DecimalType`; Python floats never enter an
expression (a float literal would turn a decimal column into a double).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.config import COURIER_TIERS, Tier


def dec(value: Decimal | int | str) -> Column:
    """Decimal literal with its natural precision and scale."""
    return F.lit(Decimal(str(value)))


def money(x: Column) -> Column:
    """Store into money, `decimal(14,2)`: halves round away from zero."""
    return x.cast("decimal(14,2)")


def trunc2(x: Column) -> Column:
    """Cut toward zero to two places, as money."""
    return money(F.when(x >= 0, F.floor(x, 2)).otherwise(F.ceil(x, 2)))


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to `scale` places, exactly.

    A decimal division first rounds to its own result scale; rounding that again
    could move a value across a half. Integer arithmetic on the scaled numerator
    rounds once: floor((2*|n|*10^s + d) / (2d)) with the sign restored, where the
    floor is an exact integer division (a - a mod b) / b. `num * 10^scale` must
    be whole, as it is for sums of two-place money or ratings.
    """
    shift = 10 ** scale
    n = (num * F.lit(shift)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2) + d
    b = d * F.lit(2)
    mag = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    q = F.when(n < 0, -mag).otherwise(mag)
    return money(q / F.lit(shift))


def processing_fee(total: Column, rate: Decimal) -> Column:
    return total * dec(rate)


def tier_index(rate_sum: Column, rate_count: Column, tiers: tuple[Tier, ...] = COURIER_TIERS) -> Column:
    """1-based tier of a mean rating given as sum and count, compared exactly.

    `sum < edge * count` avoids the rounded mean a decimal `avg` would give. A
    NULL mean (no ratings) falls through to the top tier, as the written rules
    leave it unhandled and the stored SQL does the same.
    """
    expr = F.lit(len(tiers))
    for i in range(len(tiers) - 2, -1, -1):
        edge = tiers[i].below
        expr = F.when(rate_sum < rate_count * dec(edge), F.lit(i + 1)).otherwise(expr)
    return expr


def tier_value(index: Column, attr: str, tiers: tuple[Tier, ...] = COURIER_TIERS) -> Column:
    """share or minimum of the tier with this 1-based index."""
    expr = None
    for i, t in enumerate(tiers):
        v = dec(getattr(t, attr))
        expr = F.when(index == i + 1, v) if expr is None else expr.when(index == i + 1, v)
    return expr


def payout(amount: Column, share: Column, minimum: Column) -> Column:
    """Share of the order with a minimum; a NULL amount pays NULL.

    Spark's `greatest` skips NULLs, so the NULL case is guarded explicitly.
    """
    return F.when(amount.isNotNull(), F.greatest(amount * share, minimum))
