"""Career paths: which job follows which, and after how long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salaria.sources.tables import read_table

CAREER_MOVES_SQL = """
WITH jobs AS (
    SELECT DISTINCT employee_id, upper(trim(job_id)) AS job, start_date, 0 AS present
    FROM job_history WHERE end_date IS NULL OR end_date >= start_date
    UNION ALL
    SELECT employee_id, upper(trim(job_id)), NULL, 1 FROM employees WHERE job_id IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY present, start_date, job) AS place FROM jobs),
begun AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.employee_id ORDER BY p.place) AS n
    FROM placed p LEFT JOIN placed q ON q.employee_id = p.employee_id AND q.place = p.place - 1
    WHERE q.job IS NULL OR q.job <> p.job),
moves AS (
    SELECT a.employee_id, a.job AS from_job, b.job AS to_job, b.start_date - a.start_date AS days
    FROM begun a JOIN begun b ON b.employee_id = a.employee_id AND b.n = a.n + 1),
leavers AS (SELECT from_job, count(*) AS n FROM moves GROUP BY from_job)
SELECT from_job, to_job, count(*) AS n_moves, count(DISTINCT employee_id) AS n_employees,
       CAST((20000 * count(*) + any_value(l.n)) // (2 * any_value(l.n)) * 0.01 AS DECIMAL(5,2)) AS pct_of_leavers,
       CAST(median(days) AS DOUBLE) AS median_days
FROM moves JOIN leavers l USING (from_job) GROUP BY from_job, to_job
"""


def _code(job: str) -> Column:
    return F.upper(F.trim(job))


def career_moves(employees: DataFrame, job_history: DataFrame) -> DataFrame:
    """How often each job follows another, and the median days between their starts.

    A person's dated jobs are followed by the present one; neighbours with the same code
    are one job.  Rows that end before they start are left out.  Repeated rows go before the
    windows, so that one person has at most a row for each day and job code.
    """
    dated = job_history.where("end_date is null or end_date >= start_date").select(
        "employee_id", _code("job_id").alias("job"), "start_date").distinct()
    present = employees.where("job_id is not null").select(
        "employee_id", _code("job_id").alias("job"), F.lit(None).cast("date").alias("start_date"))
    # Only the present job has no start, so nulls last puts it at the end.
    person = Window.partitionBy("employee_id").orderBy(F.col("start_date").asc_nulls_last(), "job")
    begun = (dated.unionByName(present).withColumn("before", F.lag("job").over(person))
             .where("before is null or before <> job"))
    moves = begun.select(
        "employee_id", F.col("job").alias("from_job"), F.lead("job").over(person).alias("to_job"),
        F.date_diff(F.lead("start_date").over(person), F.col("start_date")).alias("days")
    ).where("to_job is not null")
    # One row for each pair of codes from here on.
    pairs = moves.groupBy("from_job", "to_job").agg(
        F.count("*").alias("n_moves"), F.count_distinct("employee_id").alias("n_employees"),
        F.median("days").alias("median_days"))
    leavers = F.sum("n_moves").over(Window.partitionBy("from_job"))
    share = F.round((F.col("n_moves") * 100).cast("decimal(20,0)") / leavers.cast("decimal(18,0)"), 2)
    return pairs.select("from_job", "to_job", "n_moves", "n_employees",
                        share.cast("decimal(5,2)").alias("pct_of_leavers"), "median_days")


def career_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between jobs of all people, past and present."""
    return career_moves(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "job_history"))
