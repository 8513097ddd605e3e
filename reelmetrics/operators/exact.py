"""Exact means of ratios.

A mean of integer ratios (views per month, recent-title share) has no small
common denominator.  Each ratio is formed as decimal(38, 18), summed exactly,
and the mean is snapped to 12 places before the final rounding, so a mean that
lies exactly on a rounding boundary rounds away from zero as it should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient18(num: Column, den: Column) -> Column:
    """num / den as decimal(38, 18) for integer num (up to 20 digits) and den (up to 10 digits)."""
    n = num.cast("decimal(27,7)")
    d = den.cast("decimal(10,0)")
    return F.when(d != 0, (n / d).cast("decimal(38,18)"))


def mean_rounded(total: Column, count: Column, places: int = 2, scale: int = 1) -> Column:
    """round(scale * total / count, places) for an exact decimal total, half away from zero."""
    t = total.cast("decimal(38,18)") * F.lit(scale).cast("decimal(10,0)")
    c = count.cast("decimal(20,0)")
    q = F.when(c != 0, (t.cast("decimal(38,18)") / c))
    return F.round(F.round(q, 12), places).cast(f"decimal(38,{places})")
