"""Calendar arithmetic with the month-end rules business dates follow.

Spark's ``add_months`` keeps the day of month where it can (2026-06-30 minus six
months is 2025-12-30).  Payroll and HR rules treat a month end as a month end
(2025-12-31), so ``shift_months`` and ``shift_date`` re-anchor month ends.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_date(day: dt.date, months: int) -> dt.date:
    """Python twin of ``shift_months`` for literal dates such as cutoffs."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    if day.day == calendar.monthrange(day.year, day.month)[1]:
        return dt.date(year, month, last)
    return dt.date(year, month, min(day.day, last))


def ntz_literal(moment: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_months(date_col, months) -> Column:
    """Move a date by whole months; a month end stays a month end."""
    d = _col(date_col)
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def completed_years(start, as_of) -> Column:
    """Whole years from ``start`` to ``as_of``, truncated toward zero.

    Uses month-difference semantics (both month ends or equal days give whole
    months, otherwise a fraction over 31 days), so future starts give zero or a
    negative number.
    """
    end = F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of)
    return (F.months_between(end, _col(start), False) / F.lit(12)).cast("int")


def shift_days(date_col, days: int) -> Column:
    """A date moved back by ``days`` days."""
    return F.date_sub(_col(date_col), days)


def truncate_day(ts) -> Column:
    """A timestamp truncated to its date."""
    return F.to_date(_col(ts))


def month_end(date_col) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(date_col))


def next_weekday(date_col, day: str) -> Column:
    """First given weekday strictly after the date."""
    return F.next_day(_col(date_col), day)


def last_weekday_shifted(date_col, day: str, months: int) -> Column:
    """The month's last given weekday, moved ``months`` months by the month-end rule.

    The result need not fall on that weekday.
    """
    d = _col(date_col)
    last_in_month = F.next_day(F.date_sub(F.last_day(d), 7), day)
    return shift_months(last_in_month, months)
