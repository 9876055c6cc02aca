"""HR table utilities: ranking, top-k, lookups, required rows, seeded picks,
calendar arithmetic, empty departments and bulk row generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salaria.functions import (completed_years, last_weekday_shifted, month_end, next_weekday,
                               seeded_unit, shift_days, shift_months)
from salaria.operators.ordering import assign_ids, dense_rank_within, ranks_within
from salaria.session import new_run_dir
from salaria.sources.batches import append_batch, committed_batches, read_batches
from salaria.sources.tables import EMPLOYEES, read_table

AS_OF = dt.date(2026, 6, 30)
SEED = 42


def salary_ranks(employees: DataFrame) -> DataFrame:
    """Rank, dense rank and row number of salary (descending, NULLs first) per department."""
    base = employees.select("employee_id", "department_id", "salary")
    order = F.desc_nulls_first("salary")
    ranked = ranks_within(base, ["department_id"], "salary", order, [F.col("employee_id").asc()],
                          row_number="salary_row_number", rank="salary_rank")
    ranked = dense_rank_within(ranked, ["department_id"], "salary", order, name="salary_dense_rank")
    return ranked.select("employee_id", "department_id", "salary",
                         F.col("salary_rank").cast("int"), F.col("salary_dense_rank").cast("int"),
                         F.col("salary_row_number").cast("int"))


def top_k_salaries(employees: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best paid, ties by employee id; a top-k sort, not a full sort."""
    top = (employees.filter(F.col("salary").isNotNull())
           .orderBy(F.desc("salary"), F.asc("employee_id")).limit(k)
           .select("employee_id", "salary", "department_id"))
    # At most k rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.desc("salary"), F.asc("employee_id"))
    return top.select(F.row_number().over(w).alias("position"), "employee_id", "salary",
                      "department_id")


def lookup_exact(keys: DataFrame, table: DataFrame, key: str,
                 value_cols: list[str]) -> DataFrame:
    """Single-row lookup per key with status OK, NO_DATA_FOUND or TOO_MANY_ROWS.

    Values are returned only when exactly one row matched.  Matches are counted
    with a partially aggregated group-by, so a key with many rows costs no more
    than a key with one.
    """
    counts = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_matches"), *[F.min(c).alias(c) for c in value_cols])
    rows = keys.select(key).join(counts, key, "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")
    one = n == 1
    return rows.select(
        key, n.alias("n_matches"),
        F.when(n == 0, "NO_DATA_FOUND").when(one, "OK").otherwise("TOO_MANY_ROWS").alias("status"),
        *[F.when(one, F.col(c)).alias(c) for c in value_cols])


def employees_per_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department with its employee count and OK or SIN_EMPLEADOS."""
    counts = (employees.filter(F.col("department_id").isNotNull())
              .groupBy("department_id").agg(F.count(F.lit(1)).alias("n")))
    rows = departments.select("department_id").join(counts, "department_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return rows.select("department_id", n.alias("n_employees"),
                       F.when(n > 0, "OK").otherwise("SIN_EMPLEADOS").alias("status"))


class NoRowsError(RuntimeError):
    """Raised when a required condition matches no rows."""


def require_rows(df: DataFrame, condition, error: str = "SIN_EMPLEADOS") -> int:
    """Count rows matching ``condition``; raise ``NoRowsError(error)`` when there are none."""
    n = df.agg(F.count_if(condition)).first()[0]
    if not n:
        raise NoRowsError(error)
    return n


def random_pick(employees: DataFrame, seed: int = SEED, group: str = "department_id",
                key: str = "employee_id") -> DataFrame:
    """One row per group drawn by a seeded hash of the key.

    The draw depends only on seed and key values, so it is the same under any
    partitioning, and a group-by with map-side minimum keeps every group's work
    split across tasks.
    """
    draw = F.struct(seeded_unit(seed, key).alias("u"), F.col(key).alias("k"))
    return (employees.filter(F.col(group).isNotNull())
            .groupBy(group).agg(F.min(draw).alias("_pick"))
            .select(group, F.col("_pick.k").alias(key)))


def hire_date_calendar(employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Calendar arithmetic on each hire date."""
    d = F.col("hire_date")
    return employees.select(
        "employee_id", "hire_date",
        completed_years(d, as_of).alias("years"),
        shift_months(d, -6).alias("minus_six_months"),
        month_end(d).alias("month_end"),
        next_weekday(d, "FRI").alias("next_friday"),
        last_weekday_shifted(d, "FRI", 2).alias("last_friday_plus_two"),
        shift_days(d, 30).alias("minus_30_days"))


def empty_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments no employee belongs to."""
    staffed = employees.select("department_id").distinct()
    return (departments.join(staffed, "department_id", "left_anti")
            .select("department_id", "department_name"))


def generate_employees(employees: DataFrame, departments: DataFrame, n: int = 5000,
                       as_of: dt.date = AS_OF, seed: int = SEED) -> DataFrame:
    """``n`` new employees after the largest existing id, with valid references.

    Managers and departments are drawn per row: existing ids are numbered
    densely 1..M once, each new row draws an index from a seeded hash and
    finds its reference by an equi-join on that index.
    """
    spark = employees.sparkSession
    top = employees.agg(F.max("employee_id"), F.count("employee_id")).first()
    max_id, n_emp = top[0] or 0, top[1]
    n_dept = departments.filter(F.col("department_id").isNotNull()).count()
    if n_emp == 0 or n_dept == 0:
        raise ValueError("generation needs at least one employee and one department")
    mgr = assign_ids(employees.filter(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").alias("manager_id")), [F.col("manager_id").asc()], name="_mgr_ix")
    dep = assign_ids(departments.filter(F.col("department_id").isNotNull()).select(
        "department_id").distinct(), [F.col("department_id").asc()], name="_dep_ix")
    n_dep_distinct = dep.count()
    i = F.col("id")
    rows = spark.range(1, n + 1).select(
        i.alias("i"),
        (F.lit(max_id) + i).alias("employee_id"),
        (F.floor(seeded_unit(seed, F.lit("manager"), i) * n_emp) + 1).cast("long").alias("_mgr_ix"),
        (F.floor(seeded_unit(seed, F.lit("department"), i) * n_dep_distinct) + 1)
        .cast("long").alias("_dep_ix"),
        seeded_unit(seed, F.lit("commission"), i).alias("_u"))
    rows = rows.join(mgr, "_mgr_ix", "inner").join(dep, "_dep_ix", "inner")
    commission = F.when(F.col("i") % 5 == 0,
                        F.round(F.lit(0.05) + F.lit(0.25) * F.col("_u"), 2)).cast("decimal(5,2)")
    return rows.select(
        "employee_id",
        F.concat(F.lit("Nombre"), F.col("i").cast("string")).alias("first_name"),
        F.concat(F.lit("Apellido"), F.col("i").cast("string")).alias("last_name"),
        F.concat(F.lit("EMP"), F.col("employee_id").cast("string")).alias("email"),
        F.concat(F.lit("300"), F.lpad(F.col("i").cast("string"), 7, "0")).alias("phone_number"),
        F.date_sub(F.lit(as_of), (F.col("i") % 3650).cast("int")).alias("hire_date"),
        F.lit("IT_PROG").alias("job_id"),
        (F.lit(3000) + F.col("i") % 5000).cast("decimal(12,2)").alias("salary"),
        commission.alias("commission_pct"),
        F.col("manager_id").cast("long"),
        F.col("department_id").cast("int"))


def append_generated(spark: SparkSession, table_dir: str, departments: DataFrame, batch: str,
                     n: int = 5000, as_of: dt.date = AS_OF, seed: int = SEED) -> DataFrame:
    """Append generated employees to the employees in ``table_dir``, a table of batches.

    Returns the rows of the batch.  Calling it again with the same ``batch`` adds nothing.
    """
    if batch not in committed_batches(spark, table_dir):
        employees = read_batches(spark, table_dir, EMPLOYEES)
        append_batch(generate_employees(employees, departments, n, as_of, seed), table_dir, batch)
    return read_batches(spark, table_dir, EMPLOYEES, [batch])


# --------------------------------------------------------------------------- table jobs

def salary_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rank, dense rank and row number per department."""
    return salary_ranks(read_table(spark, data_dir, "employees"))


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-paid employees."""
    return top_k_salaries(read_table(spark, data_dir, "employees"))


def require_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee count and status of every department."""
    return employees_per_department(read_table(spark, data_dir, "employees"),
                                    read_table(spark, data_dir, "departments"))


def random_pick_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee per department, drawn with seed 42."""
    return random_pick(read_table(spark, data_dir, "employees"))


def calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar arithmetic on every hire date."""
    return hire_date_calendar(read_table(spark, data_dir, "employees"))


def empty_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments without employees."""
    return empty_departments(read_table(spark, data_dir, "employees"),
                             read_table(spark, data_dir, "departments"))


def generate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 generated employees, appended to a copy of the employees table."""
    table = f"{new_run_dir(spark, 'generated')}/employees"
    append_batch(read_table(spark, data_dir, "employees"), table, "stored")
    return append_generated(spark, table, read_table(spark, data_dir, "departments"), "generated")


def assign_sanction_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sanction ids 1..N by employee, date and reason."""
    sanctions = read_table(spark, data_dir, "sanctions")
    order = [F.col("id_empleado").asc(), F.col("fecha_sancion").asc_nulls_last(),
             F.col("motivo").asc_nulls_last()]
    return assign_ids(sanctions, order, 1, name="sanction_id").select(
        "sanction_id", "id_empleado", "fecha_sancion", "motivo")
