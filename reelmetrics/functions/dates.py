"""Strict date parsing and exact month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_END_AWARE_DAYS = 31  # fractional months count days over 31


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it is a real calendar date."""
    c = _c(col)
    # A cast reads this form much faster than a format does.
    return F.when(c.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def parse_day_either(col: Column | str) -> Column:
    """``yyyyMMdd`` or ``yyyy-MM-dd`` text to a date; NULL when neither gives a real date."""
    c = _c(col)
    return (
        F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    )


def parse_month(col: Column | str) -> Column:
    """``yyyy-MM`` text with month 01-12 to the first day of that month, else NULL."""
    c = _c(col)
    return F.when(
        c.rlike(r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])$"),
        F.concat(c, F.lit("-01")).try_cast("date"),
    )


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")


def month_index(col: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): consecutive months differ by one."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def exact_view_rate(views: Column, first: Column, last: Column) -> Column:
    """views / (months_between(last, first) + 1) as one division of integers.

    months_between(d2, d1) is 12 * years + months, plus (day(d2) - day(d1)) / 31
    unless both days are equal or both are month ends.  Multiplying through by 31
    gives ``31 * views / (31 * whole_months + day_diff + 31)``; IEEE division of
    exact integers is correctly rounded, so equal rates compare equal.
    """
    whole = (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))
    both_month_end = (F.last_day(last) == last) & (F.last_day(first) == first)
    day_diff = F.when(
        (F.dayofmonth(last) == F.dayofmonth(first)) | both_month_end, F.lit(0)
    ).otherwise(F.dayofmonth(last) - F.dayofmonth(first))
    numerator = (F.lit(MONTH_END_AWARE_DAYS) * views).cast("double")
    denominator = (
        F.lit(MONTH_END_AWARE_DAYS) * whole + day_diff + F.lit(MONTH_END_AWARE_DAYS)
    ).cast("double")
    return numerator / denominator


def view_rate_terms(views: Column, first: Column, last: Column) -> tuple[Column, Column]:
    """Numerator and denominator (both integers) of :func:`exact_view_rate`."""
    whole = (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))
    both_month_end = (F.last_day(last) == last) & (F.last_day(first) == first)
    day_diff = F.when(
        (F.dayofmonth(last) == F.dayofmonth(first)) | both_month_end, F.lit(0)
    ).otherwise(F.dayofmonth(last) - F.dayofmonth(first))
    num = F.lit(MONTH_END_AWARE_DAYS).cast("long") * views
    den = F.lit(MONTH_END_AWARE_DAYS) * whole + day_diff + F.lit(MONTH_END_AWARE_DAYS)
    return num, den.cast("long")
