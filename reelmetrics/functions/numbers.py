"""Exact rounding, percentage text and age decades.

Rounding is half away from zero and is done on exact values: a ratio of
integers is rounded with integer arithmetic, never through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_half_up(num: Column, den: Column, places: int = 2, scale: int = 100) -> Column:
    """round(scale * num / den, places), halves away from zero, as decimal(38, places).

    ``num`` and ``den`` must be integer-valued.  The quotient is formed with
    integral division of decimal(38, 0) operands, so nothing is lost to a double
    or to an intermediate decimal scale.  A zero or NULL divisor gives NULL.
    """
    factor = scale * (10 ** places)
    n = (_c(num).cast("decimal(38,0)") * F.lit(factor)).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    an = F.abs(n)
    ad = F.abs(d)
    two = F.lit(2).cast("decimal(38,0)")
    units = _integral_div(an * two + ad, ad * two)
    value = (units * sign).cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(38,0)")
    return F.when(ad != 0, value.cast(f"decimal(38,{places})"))


def _integral_div(a: Column, b: Column) -> Column:
    """Exact integral division of two non-negative decimal(38, 0) columns."""
    # a - pmod(a, b) is a multiple of b, so the decimal division below is exact.
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(col), places)


def percent_text(col: Column | str) -> Column:
    """A number rounded to 2 places as text with a ``%`` suffix.

    No trailing zeros, no trailing point and no leading zero below 1:
    50.00 -> ``50%``, 41.67 -> ``41.67%``, 0.50 -> ``.5%``, -25 -> ``-25%``.
    NULL gives the bare ``%``.
    """
    s = F.round(_c(col).cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    s = F.regexp_replace(s, r"\.?0+$", "")
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    s = F.when(s == "-0", F.lit("0")).otherwise(s)
    return F.concat(F.coalesce(s, F.lit("")), F.lit("%"))


def decade(col: Column | str) -> Column:
    """Truncate a non-negative integer to tens: 47 -> 40; NULL stays NULL."""
    c = _c(col)
    return (c - F.pmod(c, F.lit(10))).cast("int")


# Suffix appended to an age decade, read "decade of age": 20 -> 20대.
DECADE_SUFFIX = "대"


def decade_label(col: Column | str) -> Column:
    """Age decade as text with its suffix (``20대``); a NULL age gives the bare suffix."""
    return F.concat(F.coalesce(decade(col).cast("string"), F.lit("")), F.lit(DECADE_SUFFIX))
