"""Yearly income statements against DuckDB and their own balance."""

import glob
import os

import duckdb
import pytest

from salaria.plans import statements
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("place", ["sf0001", "odd"])
def test_statements_agree_with_sql_and_balance(spark, request, place):
    folder = request.getfixturevalue(place)
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    got = statements.year_statement_job(spark, folder)
    assert rows_of(got) == duck_rows(con, statements.YEAR_STATEMENT_SQL)
    assert got.where("earned - health - pension - solidarity - garnishment - loans - voluntary <> net").isEmpty()
