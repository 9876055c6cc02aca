"""Composite trapezoid-rule integration over a table of intervals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_integrand(x: Column) -> Column:
    """``x^2 + x^4 + 3``, the integrand used when none is given."""
    return F.pow(x, 2) + F.pow(x, 4) + F.lit(3.0)


#: Sample points of an interval that one task computes together.
POINTS_PER_PIECE = 1_000_000


def integrate_trapezoid(intervals: DataFrame, f: Callable[[Column], Column] = default_integrand,
                        n: int = 1000, id_col: str = "id", lo_col: str = "lo", hi_col: str = "hi",
                        places: int = 6) -> DataFrame:
    """``h * (f(lo)/2 + f(lo+h) + ... + f(hi-h) + f(hi)/2)`` per interval, rounded.

    Sample points are made inside a task and added up there before any shuffle.  An
    interval with more than ``POINTS_PER_PIECE`` of them is cut into pieces that are dealt
    over all tasks, so a single long integral also runs in parallel.  ``lo == hi`` gives 0.
    """
    lo, hi = F.col(lo_col).cast("double"), F.col(hi_col).cast("double")
    h = (hi - lo) / F.lit(float(n))
    pieces = intervals.select(
        F.col(id_col), lo.alias("_lo"), hi.alias("_hi"), h.alias("_h"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n // POINTS_PER_PIECE).cast("long")))
        .alias("_piece"))
    if n >= POINTS_PER_PIECE:
        # With a stated number, adaptive execution doesn't join these few rows into one task.
        tasks = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pieces = pieces.repartition(tasks, id_col, "_piece")
    first = F.col("_piece") * POINTS_PER_PIECE
    last = F.least(first + (POINTS_PER_PIECE - 1), F.lit(n).cast("long"))
    points = pieces.select(id_col, "_lo", "_hi", "_h", F.explode(F.sequence(first, last)).alias("_k"))
    x = F.col("_lo") + F.col("_k").cast("double") * F.col("_h")
    weight = F.when((F.col("_k") == 0) | (F.col("_k") == n), F.lit(0.5)).otherwise(F.lit(1.0))
    return (points.groupBy(id_col, "_lo", "_hi", "_h")
            .agg(F.sum(weight * f(x)).alias("_s"))
            .select(F.col(id_col), F.col("_lo").alias(lo_col), F.col("_hi").alias(hi_col),
                    F.round(F.col("_s") * F.col("_h"), places).alias("value")))
