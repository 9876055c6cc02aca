"""Yearly income statements from the payroll ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.plans.payroll import TOTAL, backfill, read_pay
from salaria.plans.reference_sql import settlement_sql
from salaria.session import new_run_dir

#: Statement column -> ledger column.
AMOUNTS = {"earned": "bruto", "health": "deduccion_salud", "pension": "deduccion_pension",
           "solidarity": "fondo_solidaridad", "garnishment": "embargo", "loans": "libranzas",
           "voluntary": "aporte_voluntario", "net": "neto"}

_CENTS = {"earned": "gross_c", "health": "health_c", "pension": "pension_c", "solidarity": "sol_c",
          "garnishment": "garnish_net_c", "loans": "loans_net_c", "voluntary": "vol_c",
          "net": "gross_c - total_net_c"}
YEAR_STATEMENT_SQL = (
    f"WITH run AS ({settlement_sql(None)})\n"
    "SELECT run.id_empleado, CAST(left(run.id_quincena, 4) AS INT) AS year, any_value(e.nombre) AS nombre, "
    "count(*) AS n_periods, "
    + ", ".join(f"CAST(sum(CAST({cents} AS DECIMAL(38,0))) * 0.01 AS DECIMAL(22,2)) AS {name}"
                for name, cents in _CENTS.items())
    + " FROM run JOIN pay_employees e ON e.id_empleado = run.id_empleado WHERE error IS NULL GROUP BY 1, 2")


def year_statements(ledger: DataFrame, employees: DataFrame) -> DataFrame:
    """What each employee earned, had withheld and was paid in each calendar year.

    One row for each year with a settled half-month.  Settled amounts are added up before
    names are joined.
    """
    sums = ledger.groupBy("id_empleado", F.substring("id_quincena", 1, 4).cast("int").alias("year")).agg(
        F.count("*").alias("n_periods"), *[F.sum(c).cast(TOTAL).alias(name) for name, c in AMOUNTS.items()])
    return sums.join(employees.select("id_empleado", "nombre"), "id_empleado", "left").select(
        "id_empleado", "year", "nombre", "n_periods", *AMOUNTS)


def year_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of every year of the time clock, settled into a new, empty ledger."""
    root, pay = new_run_dir(spark, "year-statements"), read_pay(spark, data_dir)
    ledger = backfill(spark, pay, f"{root}/ledger", f"{root}/log", f"{root}/work")
    return year_statements(ledger, pay.employees)
