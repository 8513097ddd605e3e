"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of every text value: space, tab, CR, LF.
WHITESPACE = " \t\r\n"


def trim_ws(col: Column | str) -> Column:
    """Trim space, tab, carriage return and line feed from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trim white space; text that is empty afterwards becomes NULL."""
    return F.nullif(trim_ws(col), F.lit(""))


def octet_length_over(col: Column | str, width: int) -> Column:
    """True when the UTF-8 encoding of the value is longer than ``width`` bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) > F.lit(width)
