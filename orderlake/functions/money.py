"""Money and ratio expressions.

Money stays decimal end to end, so distributed sums do not depend on the order in
which partitions are combined. Percentages are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import TOTAL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity, unit_price) -> Column:
    """Quantity times the order's own unit price; null if either is null."""
    return (_col(quantity) * _col(unit_price)).cast(TOTAL)


def net_amount(amount, is_returned) -> Column:
    """The amount for a kept line and 0 for a returned one (returns add nothing)."""
    return F.when(~_col(is_returned), _col(amount)).otherwise(F.lit(0).cast(TOTAL))


def sum_net(amount="order_total", is_returned="is_returned") -> Column:
    """Net revenue: sum of totals of non-returned lines, returned lines adding 0.

    Null when the group has no non-null term (only non-returned lines with null totals).
    """
    return F.sum(net_amount(amount, is_returned)).cast(TOTAL)


def sum_net_or_zero(amount="order_total", is_returned="is_returned") -> Column:
    """Net revenue counting only non-returned lines, 0.00 when there is none."""
    return F.coalesce(F.sum(F.when(~_col(is_returned), _col(amount))), F.lit(0)).cast(TOTAL)


def percent(numerator, denominator) -> Column:
    """numerator x 100 / denominator rounded half away from zero to 2 places.

    Null when the denominator is 0 or null. Computed in decimals with at least 14
    fractional digits before rounding, so the rounding is exact for realistic inputs.
    """
    num = _col(numerator).cast("decimal(22,2)")
    den = _col(denominator).cast("decimal(22,2)")
    ratio = F.round(num * F.lit(100) / den, 2)
    return F.when(den != 0, ratio).cast(TOTAL)


def round_money(value) -> Column:
    """Round a decimal to cents, half away from zero."""
    return F.round(_col(value), 2).cast(TOTAL)
