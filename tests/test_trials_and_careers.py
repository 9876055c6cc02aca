"""Policies on trial, yearly plans and career paths."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import duckdb
import pytest

from salaria.plans import adjustment as A
from salaria.plans import careers
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("place", ["sf0001", "sf001", "odd"])
def test_career_moves_agree_with_sql(spark, request, place):
    folder = request.getfixturevalue(place)
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    assert rows_of(careers.career_moves_job(spark, folder)) == duck_rows(con, careers.CAREER_MOVES_SQL)


def test_repeats_gaps_and_present_jobs(spark):
    day = dt.date
    history = [(1, "a ", day(2020, 1, 1), None), (1, "A", day(2020, 1, 1), None), (1, "B", day(2020, 1, 11), None),
               (1, "b", day(2020, 2, 1), None), (1, "C", day(2021, 1, 1), day(2020, 1, 1)),
               (2, "A", day(2020, 1, 1), None)]
    past = spark.createDataFrame(history, "employee_id long, job_id string, start_date date, end_date date")
    now = spark.createDataFrame([(1, "B"), (2, "C"), (3, "D")], "employee_id long, job_id string")
    assert rows_of(careers.career_moves(now, past)) == [
        ("A", "B", 1, 1, D(50).normalize(), 10.0), ("A", "C", 1, 1, D(50).normalize(), None)]
