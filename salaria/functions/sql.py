"""The calendar, money and integration rules as SQL functions, for SQL users.

``register_functions`` defines session-scoped SQL functions whose bodies are
plain Spark SQL expressions, so Catalyst inlines them like built-ins (no Python
runs per row).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, body)
SQL_FUNCTIONS = {
    "completed_years": (
        "start DATE, as_of DATE", "INT",
        "CAST(months_between(as_of, start, false) / 12 AS INT)"),
    "shift_months": (
        "d DATE, n INT", "DATE",
        "CASE WHEN d = last_day(d) THEN last_day(add_months(d, n)) ELSE add_months(d, n) END"),
    "last_weekday_shifted": (
        "d DATE, day STRING, n INT", "DATE",
        "CASE WHEN next_day(date_sub(last_day(d), 7), day)"
        " = last_day(next_day(date_sub(last_day(d), 7), day))"
        " THEN last_day(add_months(next_day(date_sub(last_day(d), 7), day), n))"
        " ELSE add_months(next_day(date_sub(last_day(d), 7), day), n) END"),
    "format_money": (
        "v DECIMAL(38,6)", "STRING",
        "format_number(CAST(round(v, 2) AS DECIMAL(22,2)), 2)"),
    "default_integrand": (
        "x DOUBLE", "DOUBLE", "pow(x, 2) + pow(x, 4) + 3"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
