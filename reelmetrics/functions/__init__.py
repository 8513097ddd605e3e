"""Column expressions shared by the loaders and the analyses."""

from reelmetrics.functions.text import blank_to_null, octet_length_over, trim_ws
from reelmetrics.functions.dates import (
    MONTH_END_AWARE_DAYS,
    exact_view_rate,
    month_index,
    month_start,
    parse_day,
    parse_day_either,
    parse_month,
)
from reelmetrics.functions.numbers import (
    decade,
    decade_label,
    percent_text,
    ratio_half_up,
    round_half_up,
)

__all__ = [
    "MONTH_END_AWARE_DAYS",
    "blank_to_null",
    "decade",
    "decade_label",
    "exact_view_rate",
    "month_index",
    "month_start",
    "octet_length_over",
    "parse_day",
    "parse_day_either",
    "parse_month",
    "percent_text",
    "ratio_half_up",
    "round_half_up",
    "trim_ws",
]
