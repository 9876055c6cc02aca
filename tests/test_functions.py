"""Calendar, money and integration expressions on hand-worked values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salaria.functions import (completed_years, format_money, last_weekday_shifted,
                               least_strict, seeded_unit, shift_date, shift_months)
from salaria.functions.numeric import integrate_trapezoid


def test_shift_date_keeps_month_end():
    assert shift_date(dt.date(2026, 6, 30), -6) == dt.date(2025, 12, 31)
    assert shift_date(dt.date(2026, 6, 30), -24) == dt.date(2024, 6, 30)
    assert shift_date(dt.date(2026, 3, 15), -1) == dt.date(2026, 2, 15)
    assert shift_date(dt.date(2024, 2, 29), 12) == dt.date(2025, 2, 28)
    assert shift_date(dt.date(2026, 1, 31), 1) == dt.date(2026, 2, 28)


def test_shift_months_column_matches_python(spark):
    days = [dt.date(2026, 6, 30), dt.date(2026, 1, 31), dt.date(2025, 2, 28),
            dt.date(2024, 2, 29), dt.date(2026, 5, 17), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(shift_months("d", -6)).collect()]
    assert got == [None if d is None else shift_date(d, -6) for d in days]


@pytest.mark.parametrize("start,years", [
    (dt.date(2022, 6, 30), 4), (dt.date(2022, 7, 1), 3), (dt.date(2023, 6, 30), 3),
    (dt.date(2020, 6, 30), 6), (dt.date(2020, 7, 1), 5), (dt.date(2015, 6, 30), 11),
    (dt.date(2015, 7, 1), 10), (dt.date(2027, 1, 1), 0), (dt.date(2028, 7, 15), -2),
])
def test_completed_years_boundaries(spark, start, years):
    df = spark.createDataFrame([(start,)], "d date")
    assert df.select(completed_years("d", dt.date(2026, 6, 30))).first()[0] == years


def test_last_friday_moved_two_months(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 15),)], "d date")
    assert df.select(last_weekday_shifted("d", "FRI", 2)).first()[0] == dt.date(2026, 3, 30)


def test_format_money_rounds_half_up_and_keeps_sign(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-12345.6"),), (None,),
                                (Decimal("1200000"),)], "v decimal(12,3)")
    assert [r[0] for r in df.select(format_money("v")).collect()] == [
        "2.35", "-12,345.60", None, "1,200,000.00"]


def test_least_strict_propagates_null(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (3, 2)], "a int, b int")
    assert [r[0] for r in df.select(least_strict("a", "b")).collect()] == [None, 1, 2]


def test_seeded_unit_is_repeatable_and_partition_free(spark):
    df = spark.range(1000)
    a = df.select("id", seeded_unit(7, "id").alias("u"))
    b = df.repartition(13).select("id", seeded_unit(7, "id").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    values = [r.u for r in a.collect()]
    assert all(0.0 <= v < 1.0 for v in values)
    assert 0.4 < sum(values) / len(values) < 0.6


def test_trapezoid_worked_values(spark):
    intervals = spark.createDataFrame([(1, 0.0, 3.0), (2, 1.5, 1.5)], "id int, lo double, hi double")
    got = {r.id: r.value for r in integrate_trapezoid(intervals).collect()}
    assert got[1] == pytest.approx(66.600085, rel=1e-9)
    assert got[2] == 0.0
    square = {r.id: r.value for r in integrate_trapezoid(intervals, f=lambda x: x * x).collect()}
    # The unrounded sum is 9.0000045, a tie at six places, so either neighbour is right.
    assert square[1] == pytest.approx(9.0000045, abs=1e-6)


def test_trapezoid_against_python(spark):
    rows = [(i, float(i) / 7, float(i) / 3) for i in range(1, 20)]
    intervals = spark.createDataFrame(rows, "id int, lo double, hi double")
    got = {r.id: r.value for r in integrate_trapezoid(intervals, n=100).collect()}
    for i, lo, hi in rows:
        h = (hi - lo) / 100
        f = [(lo + k * h) ** 2 + (lo + k * h) ** 4 + 3 for k in range(101)]
        want = round(h * (f[0] / 2 + sum(f[1:-1]) + f[-1] / 2), 6)
        assert got[i] == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_long_integrals_are_cut_into_pieces(spark, monkeypatch):
    from salaria.functions import numeric

    intervals = spark.createDataFrame([(1, 0.0, 3.0), (2, 1.0, 1.0), (3, -2.0, 0.5)], "id int, lo double, hi double")
    whole = {r.id: r.value for r in numeric.integrate_trapezoid(intervals, n=1000).collect()}
    for size in (1, 7, 500, 1000, 1001):
        monkeypatch.setattr(numeric, "POINTS_PER_PIECE", size)
        cut = {r.id: r.value for r in numeric.integrate_trapezoid(intervals, n=1000).collect()}
        assert cut == pytest.approx(whole, rel=1e-9)


def test_one_long_integral(spark):
    from salaria.functions import numeric

    one = spark.createDataFrame([(1, 0.0, 1.0)], "id int, lo double, hi double")
    # The integral of x^2 + x^4 + 3 from 0 to 1.
    assert numeric.integrate_trapezoid(one, n=50_000_000).first().value == pytest.approx(1 / 3 + 1 / 5 + 3, abs=1e-6)
