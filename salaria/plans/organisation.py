"""Organisation charts and staffing history.

The chart is folded up by pointer doubling: each round an employee's pointer reaches twice
as far up, so a chain of a thousand managers takes ten rounds, and totals below a manager
are added up along the same pointers.  The staffing history turns dated intervals into a
few change events per employee and sums those by month, in place of counting everybody on
every month end.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.functions import dec
from salaria.session import shared_dir
from salaria.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)
MANAGER_TOTALS_SQL = Path(__file__).with_name("sql").joinpath("manager_totals.sql").read_text("utf-8")
HEADCOUNT_SQL = Path(__file__).with_name("sql").joinpath("monthly_headcounts.sql").read_text("utf-8")

_TOTAL = "decimal(22,2)"


# --------------------------------------------------------------------------- chart

def manager_rollup(employees: DataFrame) -> DataFrame:
    """Each employee's level, top manager, and the people and salaries anywhere below.

    A manager who is null or unknown makes a top.  Those whose managers lead into a cycle
    have ``in_cycle`` true and no level, top or totals.  ``employee_id`` must be unique.
    """
    shared_dir(employees.sparkSession)
    people = employees.select("employee_id", "manager_id", F.coalesce("salary", dec(0)).cast(_TOTAL).alias("salary"))
    known = people.select(F.col("employee_id").alias("manager_id"), F.col("employee_id").alias("up"))
    top = F.col("up").isNull()
    chart = people.join(known, "manager_id", "left").select(
        "employee_id", "up", "salary", F.when(top, 0).cast("long").alias("level"),
        F.when(top, F.col("employee_id")).alias("top_id"),
        F.lit(1).cast("long").alias("people"), F.col("salary").alias("total")).checkpoint()
    direct = chart.where("up is not null").groupBy(F.col("up").alias("employee_id")).agg(
        F.count("*").alias("n_direct")).checkpoint()

    reach, open_ends = 1, chart.where("up is not null").count()
    while open_ends:
        # Pointers of length ``reach``: totals so far cover everybody less than that far below.
        above = chart.select(F.col("employee_id").alias("up"), F.col("up").alias("next_up"),
                             F.col("level").alias("up_level"), F.col("top_id").alias("up_top"))
        below = chart.where("up is not null").groupBy(F.col("up").alias("employee_id")).agg(
            F.sum("people").alias("more_people"), F.sum("total").cast(_TOTAL).alias("more")).checkpoint()
        chart = chart.join(above, "up", "left").join(below, "employee_id", "left").select(
            "employee_id", F.col("next_up").alias("up"), "salary",
            F.coalesce("level", F.col("up_level") + reach).alias("level"),
            F.coalesce("top_id", "up_top").alias("top_id"),
            (F.col("people") + F.coalesce("more_people", F.lit(0))).alias("people"),
            (F.col("total") + F.coalesce("more", dec(0))).cast(_TOTAL).alias("total")).checkpoint()
        reach, before, open_ends = 2 * reach, open_ends, chart.where("level is null").count()
        if open_ends == before:
            # Above the end of a long chain there are shorter ones, so some chain ends in
            # every round until only cycles are left.
            break

    ended = F.col("level").isNotNull()
    return chart.join(direct, "employee_id", "left").select(
        "employee_id", F.col("level").cast("int").alias("level"), "top_id",
        F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
        F.when(ended, F.col("people") - 1).alias("n_below"),
        F.when(ended, F.col("total") - F.col("salary")).cast(_TOTAL).alias("salary_below"),
        (~ended).alias("in_cycle"))


# --------------------------------------------------------------------------- staffing history

def _month(date: str | Column) -> Column:
    """Months since year 0, as a number to count with."""
    return F.year(date) * 12 + F.month(date) - 1


def _stays(employees: DataFrame, job_history: DataFrame, last: int) -> DataFrame:
    """Per employee the months in which a stay in a department begins, in order.

    ``stays`` holds (``month``, ``department_id``), the first one in the month of hire.
    """
    end = F.coalesce("end_date", F.lit(dt.date(9999, 12, 31)))
    last_month = _month(end) - F.when(end == F.last_day(end), 0).otherwise(1)
    # Of intervals over the same months only the first in rank can ever count, so nobody
    # has more of them than there are pairs of months, however many rows there are.
    rank = F.struct((-F.unix_date("start_date")).alias("age"), F.col("department_id").isNull().alias("nowhere"),
                    "department_id")
    jobs = (job_history.where("start_date is not null")
            .groupBy("employee_id", _month("start_date").alias("begin"), F.least(last_month, F.lit(last)).alias("end"))
            .agg(F.min(rank).alias("rank")).where(F.col("begin") <= F.col("end"))
            .groupBy("employee_id").agg(F.collect_list(F.struct("begin", "end", "rank")).alias("jobs")))

    no_jobs = F.array().cast("array<struct<begin:int,end:int,rank:struct<age:int,nowhere:boolean,department_id:int>>>")
    staff = (employees.select("employee_id", "department_id", _month("hire_date").alias("hired"))
             .where(F.col("hired") <= last).join(jobs, "employee_id", "left")
             .withColumn("jobs", F.coalesce("jobs", no_jobs)))
    borders = F.concat(F.array("hired"), F.transform("jobs", lambda j: j["begin"]),
                       F.transform("jobs", lambda j: j["end"] + 1))
    borders = F.array_sort(F.array_distinct(F.filter(
        borders, lambda m: (m >= F.col("hired")) & (m <= last))))

    def department(month: Column) -> Column:
        first = F.array_min(F.transform(F.filter("jobs", lambda j: (j["begin"] <= month) & (j["end"] >= month)),
                                        lambda j: j["rank"]))
        return F.struct(month.alias("month"), F.when(first.isNull(), F.col("department_id")).otherwise(
            first["department_id"]).alias("department_id"))

    staff = staff.withColumn("borders", borders).withColumn("stays", F.transform("borders", department))
    return staff.select("employee_id", F.filter("stays", lambda s, i: (i == 0) | ~s["department_id"].eqNullSafe(
        F.get("stays", i - 1)["department_id"])).alias("stays"))


def headcount_history(employees: DataFrame, job_history: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Headcount, hires and transfers of each department at every month end up to ``as_of``.

    People count from their month of hire on.  Their department is that of the job then
    running, of several the one begun last (then the smallest id), or else their present one.
    """
    last = as_of.year * 12 + as_of.month - 1 - ((as_of + dt.timedelta(days=1)).month == as_of.month)

    def change(stay: Column, before: Column, i: Column) -> Column:
        one, none, moved = F.lit(1), F.lit(0), F.when(i > 0, 1).otherwise(0)
        arrives = F.struct(stay["month"].alias("month"), stay["department_id"].alias("department_id"),
                           one.alias("people"), (one - moved).alias("hired"), moved.alias("moved_in"),
                           none.alias("moved_out"))
        leaves = F.struct(stay["month"].alias("month"), before["department_id"].alias("department_id"),
                          (-moved).alias("people"), none.alias("hired"), none.alias("moved_in"),
                          moved.alias("moved_out"))
        return F.when(i > 0, F.array(arrives, leaves)).otherwise(F.array(arrives))

    changes = _stays(employees, job_history, last).select(F.explode(F.flatten(F.transform(
        "stays", lambda s, i: change(s, F.get("stays", i - 1), i)))).alias("c")).select("c.*")
    counted = ["people", "hired", "moved_in", "moved_out"]
    monthly = changes.groupBy("department_id", "month").agg(*[F.sum(c).alias(c) for c in counted])

    # From here on there is at most one row for each department and month.
    months = F.sort_array(F.collect_list(F.struct("month", *counted)))
    filled = monthly.groupBy("department_id").agg(months.alias("changes")).select(
        "department_id", F.explode(F.transform(
            F.sequence(F.col("changes")[0]["month"], F.lit(last)), lambda m: F.struct(
                m.alias("month"),
                F.aggregate(F.filter("changes", lambda c: c["month"] <= m), F.lit(0).cast("long"),
                            lambda total, c: total + c["people"]).alias("headcount"),
                F.get(F.filter("changes", lambda c: c["month"] == m), F.lit(0)).alias("now")))).alias("m"))
    month_end = F.last_day(F.make_date((F.col("m.month") / 12).cast("int"), F.col("m.month") % 12 + 1, F.lit(1)))
    return filled.select(
        month_end.alias("month_end"), "department_id", "m.headcount",
        *[F.coalesce(F.col(f"m.now.{c}"), F.lit(0)).cast("long").alias(c) for c in counted[1:]]
    ).where("headcount > 0 or moved_out > 0")


# --------------------------------------------------------------------------- table jobs

def manager_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation chart totals of all employees."""
    return manager_rollup(read_table(spark, data_dir, "employees"))


def headcount_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcounts, hires and transfers of all departments."""
    return headcount_history(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "job_history"))
