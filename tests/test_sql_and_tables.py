"""SQL-callable functions and table operators."""

import datetime as dt

from pyspark.sql import functions as F

from salaria.functions.sql import register_functions
from salaria.operators.tables import append_rows, update_where


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT completed_years(DATE'2022-06-30', DATE'2026-06-30') AS y, "
        "shift_months(DATE'2026-06-30', -6) AS m, "
        "last_weekday_shifted(DATE'2026-01-15', 'FRI', 2) AS f, "
        "format_money(-12345.675) AS t, default_integrand(1.0) AS v").first()
    assert (row.y, row.m, row.f, row.t, row.v) == (
        4, dt.date(2025, 12, 31), dt.date(2026, 3, 30), "-12,345.68", 5.0)


def test_update_sees_pre_update_values(spark):
    df = spark.createDataFrame([(1, 10, 0), (2, 20, 0), (3, None, 0)], "k int, a int, b int")
    out = update_where(df, F.col("a") > 15, {"a": F.col("a") + 1, "b": F.col("a")})
    assert sorted(out.collect()) == [(1, 10, 0), (2, 21, 20), (3, None, 0)]


def test_append_rows_fills_defaults(spark, scratch):
    target = f"{scratch}/t"
    types = {"id": "long", "name": "string", "state": "string"}
    append_rows(spark.createDataFrame([(1, "a")], "id long, name string"), target,
                ["id", "name", "state"], types, {"state": "ACTIVO"})
    append_rows(spark.createDataFrame([(2,)], "id long"), target, ["id", "name", "state"], types)
    assert sorted(spark.read.parquet(target).collect()) == [(1, "a", "ACTIVO"), (2, None, None)]
