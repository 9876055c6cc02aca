"""Payments that late time-clock rows make wrong.

Only pairs of employee and period with a late row can be wrong, so hours are totalled once
for those alone, with and without the late rows, and pay is computed from both totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.plans import payroll as P
from salaria.session import new_run_dir

PERIOD_LABEL = "^[0-9]{4}-Q[12]-[A-Z]{3}$"


def late_corrections(pay: P.PayTables, out_dir: str, as_of: dt.date = P.AS_OF) -> tuple[DataFrame, DataFrame]:
    """Wrong payments of active employees, and pairs that cannot be computed, with their ``error``.

    A row is late if recorded after its period's last day.  ``correction`` is what is still
    owed, negative if too much was paid.  Labels that name no period are left out.  Both
    results are read back from ``out_dir``.
    """
    spark, params = pay.hours.sparkSession, P.load_parameters(pay.parameters)
    _, end = P.period_bounds(F.col("id_quincena"))
    late = F.to_date("registrado_en") > end
    active = pay.employees.where(F.col("estado") == P.ACTIVE_EMPLOYEE)
    totals = (pay.hours.where(F.col("id_quincena").rlike(PERIOD_LABEL) & end.isNotNull())
              .groupBy("id_empleado", "id_quincena").agg(
                  F.count_if(late).alias("late_rows"), *P.hours_by_type("due_"), *P.hours_by_type("paid_", ~late))
              .where("late_rows > 0").join(active.select("id_empleado"), "id_empleado", "left_semi"))
    totals.write.parquet(f"{out_dir}/totals")
    totals = spark.read.parquet(f"{out_dir}/totals")

    def pay_from(version: str) -> DataFrame:
        hours = totals.select("id_empleado", "id_quincena", *[
            F.col(f"{version}_{name}").alias(name) for name in P.HOUR_TOTALS])
        computed = P.compute_pay(pay, totals, [], params, as_of, hours)
        return P.net_pay(computed, "id_quincena", "error").select(
            "id_empleado", "id_quincena", F.col("gross").alias(f"gross_{version}"),
            F.col("net").alias(f"net_{version}"), F.col("error").alias(f"error_{version}"))

    key = ["id_empleado", "id_quincena"]
    both = totals.select(*key, "late_rows").join(pay_from("paid"), key).join(pay_from("due"), key)
    both.withColumn("error", F.coalesce("error_paid", "error_due")).write.parquet(f"{out_dir}/compared")
    both = spark.read.parquet(f"{out_dir}/compared")
    both.where("error is not null").select(*key, "late_rows", "error").write.parquet(f"{out_dir}/rejected")
    wrong = both.where("error is null and (gross_paid != gross_due or net_paid != net_due)")
    return (wrong.select(*key, "late_rows", "gross_paid", "gross_due", "net_paid", "net_due",
                         (F.col("net_due") - F.col("net_paid")).cast("decimal(13,2)").alias("correction")),
            spark.read.parquet(f"{out_dir}/rejected"))


def late_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts owed or overpaid because of late time-clock rows, in every period."""
    return late_corrections(P.read_pay(spark, data_dir), new_run_dir(spark, "pay-corrections"))[0]
