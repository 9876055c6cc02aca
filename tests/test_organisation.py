"""Organisation chart and staffing history against DuckDB and small made-up charts."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import duckdb
import pytest

from salaria.plans import organisation as O
from salaria.sources import tables as T
from tests.helpers import duck_rows, rows_of


def tables(folder):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    return con


@pytest.mark.parametrize("place", ["sf0001", "odd"])
def test_agrees_with_sql(spark, request, place):
    folder = request.getfixturevalue(place)
    con = tables(folder)
    assert rows_of(O.manager_rollup_job(spark, folder)) == duck_rows(con, O.MANAGER_TOTALS_SQL)
    assert rows_of(O.headcount_history_job(spark, folder)) == duck_rows(con, O.HEADCOUNT_SQL)


def test_long_chains_and_cycles(spark):
    boss = {i: i - 1 for i in range(1, 60)}                    # 0 <- 1 <- ... <- 59
    boss |= {0: None, 100: 999, 101: 100, 200: 200, 201: 200,  # unknown manager; own manager
             300: 301, 301: 302, 302: 300, 303: 302, 304: 303}
    people = spark.createDataFrame([(i, m, D(i) if i % 7 else None) for i, m in boss.items()],
                                   "employee_id long, manager_id long, salary decimal(12,2)")
    got = {r.employee_id: r for r in O.manager_rollup(people).collect()}
    for i in range(60):
        below = [k for k in range(i + 1, 60)]
        assert (got[i].level, got[i].top_id, got[i].n_direct, got[i].n_below) == (i, 0, int(i < 59), len(below))
        assert got[i].salary_below == sum(k for k in below if k % 7) and not got[i].in_cycle
    assert (got[100].top_id, got[100].n_below, got[101].level) == (100, 1, 1)
    assert {i for i, r in got.items() if r.in_cycle} == {200, 201, 300, 301, 302, 303, 304}
    assert (got[200].n_direct, got[302].n_direct, got[304].n_direct) == (2, 2, 0)
    assert got[303].level is got[303].top_id is got[303].n_below is got[303].salary_below is None
    assert sum(1 + r.n_below for r in got.values() if r.level == 0) == sum(not r.in_cycle for r in got.values())
    assert O.manager_rollup(people.limit(0)).count() == 0


def test_headcounts_of_overlapping_jobs(spark):
    day = dt.date
    staff = spark.createDataFrame(
        [(1, "a", "b", "e", None, day(2026, 1, 31), "J", None, None, None, 10),
         (2, "a", "b", "e", None, None, "J", None, None, None, 10),
         (3, "a", "b", "e", None, day(2026, 7, 1), "J", None, None, None, 10)], T.EMPLOYEES)
    jobs = spark.createDataFrame(
        [(1, day(2026, 2, 10), day(2026, 4, 29), "J", 20), (1, day(2026, 2, 10), day(2026, 4, 29), "J", 20),
         (1, day(2026, 3, 1), day(2026, 3, 31), "J", None), (1, day(2026, 3, 1), day(2026, 3, 30), "J", 5),
         (1, day(2026, 6, 30), None, "J", 30), (9, day(2026, 1, 1), None, "J", 40)], T.JOB_HISTORY)
    got = {(r.month_end.month, r.department_id): tuple(r)[2:] for r in O.headcount_history(staff, jobs).collect()}
    assert got == {(1, 10): (1, 1, 0, 0), (2, 20): (1, 0, 1, 0), (2, 10): (0, 0, 0, 1),
                   (3, None): (1, 0, 1, 0), (3, 20): (0, 0, 0, 1), (4, 10): (1, 0, 1, 0), (4, None): (0, 0, 0, 1),
                   (5, 10): (1, 0, 0, 0), (6, 30): (1, 0, 1, 0), (6, 10): (0, 0, 0, 1)}
