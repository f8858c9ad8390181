"""Column helpers for semantics that differ between SQL dialects and Spark."""

from ledgerline.functions.text import fold, fold_trim, canonical_label
from ledgerline.functions.dates import us_week, day_name, month_name, year_month, add_months_keep_time
from ledgerline.functions.clock import clock_seconds, clock_hour, hour_of_24, time_of_day
from ledgerline.functions.numeric import parse_whole_number, rounded_mean, int_percent, is_yes

__all__ = [
    "fold",
    "fold_trim",
    "canonical_label",
    "us_week",
    "day_name",
    "month_name",
    "year_month",
    "add_months_keep_time",
    "clock_seconds",
    "clock_hour",
    "hour_of_24",
    "rounded_mean",
    "time_of_day",
    "parse_whole_number",
    "int_percent",
    "is_yes",
]
