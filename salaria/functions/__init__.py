"""Column expressions shared by the jobs."""

from salaria.functions.dates import (completed_years, last_weekday_shifted, month_end,
                                     next_weekday, ntz_literal, shift_date, shift_days, shift_months,
                                     truncate_day)
from salaria.functions.numbers import (dec, format_money, format_time, least_strict,
                                       null_default, percent_change, round_half_up,
                                       safe_divide, seeded_unit, truncate_number)

__all__ = [
    "completed_years", "last_weekday_shifted", "month_end", "next_weekday", "ntz_literal", "shift_date",
    "shift_days", "shift_months", "truncate_day", "dec", "format_money", "format_time",
    "least_strict", "null_default", "percent_change", "round_half_up", "safe_divide",
    "seeded_unit", "truncate_number",
]
