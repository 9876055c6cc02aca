"""Exact money helpers.

Money stays in narrow decimals: Spark keeps at most 38 digits and silently cuts
the scale of wide products and quotients, so operands are kept small, products
are taken before quotients, and rounding is half-up once per component.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value) -> Column:
    """A decimal literal of minimal precision (``2`` rather than ``int 2``)."""
    return F.lit(Decimal(str(value)))


def round_half_up(col, places: int = 2) -> Column:
    """Round half away from zero, as money rounding expects."""
    return F.round(_col(col), places)


def truncate_number(col) -> Column:
    """Numeric truncation toward zero."""
    return _col(col).cast("long")


def least_strict(a, b) -> Column:
    """``least`` that is NULL when either side is NULL (Spark's skips NULLs)."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


def null_default(col, value) -> Column:
    """The value, or a default when NULL."""
    return F.coalesce(_col(col), value if isinstance(value, Column) else F.lit(value))


def safe_divide(a, b) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(a), F.nullif(_col(b), F.lit(0)))


def percent_change(old, new, places: int = 2) -> Column:
    """``(new - old) / old * 100`` rounded, NULL when ``old`` is zero."""
    old, new = _col(old), _col(new)
    return F.round(safe_divide((new - old) * dec(100), old), places)


def format_money(col, precision: int = 22) -> Column:
    """Text with thousands separators and two decimals, sign kept: ``-12,345.60``.

    The value is first rounded half-up to two places by a decimal cast, so the
    formatter's own rounding never applies.
    """
    return F.format_number(F.round(_col(col), 2).cast(f"decimal({precision},2)"), 2)


def format_time(col) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(col), "yyyy-MM-dd HH:mm:ss")


def seeded_unit(seed: int, *keys) -> Column:
    """A repeatable value in [0, 1) from a seed and key columns.

    It depends only on the values, not on partitioning or row order, so a
    recomputed task draws the same numbers.
    """
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
