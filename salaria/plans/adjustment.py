"""Rule-driven salary adjustment.

A policy (variant) compares each employee's salary with the mean of the
department, decides who is eligible for a raise and in which tier, previews the
cost, applies the raise to a candidate copy of the employees table, audits every
change, validates the result against a cap, and publishes salaries and audit
together only when the gate accepts.

Three stages deliberately use three rule sets, as the business process does:

* diagnose / decide -- whole-department mean rounded to cents, gap measured
  against the salary, recent history judged by ``end_date``;
* preview           -- mean over employees passing the preview filter, gap
  measured against the mean, projected salary clamped at the cap;
* apply / audit     -- whole-department exact mean, gap against the mean rounded
  to cents, cap used as a filter.

Department statistics are a partially aggregated ``groupBy`` joined back (the
largest department can hold a third of all people, so no window over a
department is used); the dense salary rank is computed over distinct
(department, salary) pairs with the range-partitioned position operator.
Every threshold comparison that decides a tier or eligibility is made by
cross-multiplying exact decimals, never on a rounded quotient.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salaria.functions import (completed_years, dec, format_money, format_time, ntz_literal,
                               shift_date)
from salaria.operators.ordering import dense_rank_within, positions_within
from salaria.session import new_run_dir
from salaria.sources.tables import read_table

log = logging.getLogger(__name__)

AS_OF = dt.date(2026, 6, 30)
RUN_TAG = "T1-V3-RUN1"
RUN_USER = "PAYROLL_ADMIN"
RUN_AT = dt.datetime(2026, 6, 30, 12, 0, 0)

MONEY = "decimal(12,2)"
WIDE = "decimal(22,10)"
TOTAL = "decimal(22,2)"


@dataclass(frozen=True)
class Policy:
    """One adjustment variant.  Percentages are stored as percent values."""

    variant_id: int = 3
    variant_name: str = "Variante 3"
    excluded_department_id: int | None = 100
    min_years_service: int = 4
    recent_job_history_months: int = 24
    gap_high_threshold_pct: Decimal = Decimal("12")
    gap_mid_threshold_pct: Decimal = Decimal("6")
    raise_high_pct: Decimal = Decimal("7")
    raise_mid_pct: Decimal = Decimal("4")
    raise_low_pct: Decimal = Decimal("2")
    max_salary_vs_avg_pct: Decimal = Decimal("118")
    notes: str = ""

    @property
    def label_prefix(self) -> str:
        return f"V{self.variant_id}"


# The three known variants: 3 is the reference policy; 1 relaxes the cap so a
# run is accepted; 2 demands 99 years of service so nobody qualifies.
POLICY_3 = Policy()
POLICY_1 = dataclasses.replace(POLICY_3, variant_id=1, variant_name="Variante 1",
                               max_salary_vs_avg_pct=Decimal("500"))
POLICY_2 = dataclasses.replace(POLICY_3, variant_id=2, variant_name="Variante 2",
                               min_years_service=99)
POLICIES = {1: POLICY_1, 2: POLICY_2, 3: POLICY_3}


def policy_frame(spark: SparkSession, policies=POLICIES) -> DataFrame:
    """The variants as a small table, one row per variant."""
    rows = [dataclasses.astuple(p) for p in policies.values()]
    schema = ("variant_id int, variant_name string, excluded_department_id int, "
              "min_years_service int, recent_job_history_months int, "
              "gap_high_threshold_pct decimal(5,2), gap_mid_threshold_pct decimal(5,2), "
              "raise_high_pct decimal(5,2), raise_mid_pct decimal(5,2), raise_low_pct decimal(5,2), "
              "max_salary_vs_avg_pct decimal(5,2), notes string")
    return spark.createDataFrame(rows, schema)


def adjust_policy(policies: DataFrame, variant_id: int) -> Policy:
    """Fetch one variant's twelve values from a policy table; fails unless exactly one row."""
    rows = policies.filter(F.col("variant_id") == variant_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"policy {variant_id}: expected one row, found {len(rows)}")
    r = rows[0].asDict()
    return Policy(**{f.name: r[f.name] for f in dataclasses.fields(Policy)})


class HrTables(NamedTuple):
    employees: DataFrame
    departments: DataFrame
    job_history: DataFrame


def read_hr(spark: SparkSession, data_dir: str) -> HrTables:
    return HrTables(read_table(spark, data_dir, "employees"),
                    read_table(spark, data_dir, "departments"),
                    read_table(spark, data_dir, "job_history"))


# --------------------------------------------------------------------------- helpers

def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Equi-join where NULL keys match each other (NULL departments form one group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def department_stats(employees: DataFrame) -> DataFrame:
    """Per department: employee count, salary count, exact salary sum and maximum.

    NULL salaries are counted as employees but skipped by sum and maximum; NULL
    department ids form one group.
    """
    return employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("dept_n"),
        F.count("salary").alias("dept_n_salary"),
        F.sum("salary").cast("decimal(20,2)").alias("dept_sum"),
        F.max("salary").alias("dept_max"))


def _exact_mean(sum_col: str = "dept_sum", n_col: str = "dept_n_salary") -> Column:
    return F.col(sum_col) / F.nullif(F.col(n_col).cast("decimal(20,0)"), dec(0))


def _mean_times(pct: Decimal, sum_col: str = "dept_sum", n_col: str = "dept_n_salary") -> Column:
    """``mean * pct / 100`` computed as one quotient, exact to 16 places."""
    return (F.col(sum_col) * dec(pct)) / F.nullif(
        F.col(n_col).cast("decimal(20,0)") * dec(100), dec(0))


def _recent_history(job_history: DataFrame, date_col: str, cutoff: dt.date) -> DataFrame:
    """Distinct employees with a job-history row dated on or after the cutoff."""
    return (job_history.filter(F.col(date_col) >= F.lit(cutoff))
            .select("employee_id").distinct())


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit("SI")).otherwise(F.lit("NO"))


# --------------------------------------------------------------------------- diagnose

def compare_salaries(hr: HrTables, policy: Policy = POLICY_3, as_of: dt.date = AS_OF) -> DataFrame:
    """Per employee: tenure, department mean/max/size, gap to the mean, history flag."""
    emp = hr.employees
    stats = department_stats(emp).withColumn(
        "dept_avg_salary", F.round(_exact_mean(), 2).cast(MONEY))
    cutoff = shift_date(as_of, -policy.recent_job_history_months)
    recent = _recent_history(hr.job_history, "end_date", cutoff).withColumn("_recent", F.lit(True))
    depts = hr.departments.select("department_id", "department_name")

    enriched = _join_null_safe(emp, stats, ["department_id"], "left")
    enriched = enriched.join(recent, "employee_id", "left")
    enriched = enriched.join(depts, "department_id", "left")
    avg, sal = F.col("dept_avg_salary"), F.col("salary")
    gap = F.when(avg > sal, F.round(F.try_divide(avg - sal, sal) * dec(100), 2)).otherwise(dec(0))
    return enriched.select(
        "employee_id", "first_name", "last_name", "job_id", "manager_id", "department_id",
        "department_name", "salary", "hire_date",
        completed_years("hire_date", as_of).alias("years_service"),
        "dept_avg_salary",
        F.col("dept_max").cast(MONEY).alias("dept_max_salary"),
        F.col("dept_n").alias("dept_employee_count"),
        gap.cast(MONEY).alias("pct_gap_to_avg"),
        _flag(F.col("_recent").isNotNull()).alias("recent_job_history_flag"))


def diagnose(hr: HrTables, policy: Policy = POLICY_3, as_of: dt.date = AS_OF) -> DataFrame:
    """The comparison of each salary with its department, and its rank there."""
    rows = compare_salaries(hr, policy, as_of)
    ranked = dense_rank_within(rows, ["department_id"], "salary", F.desc_nulls_first("salary"),
                               name="salary_rank_in_department")
    return ranked.select(*rows.columns, F.col("salary_rank_in_department").cast("int"))


def _manager_or_exec(job: Column) -> Column:
    return job.like("%MAN") | job.like("%MGR") | job.like("%VP%") | job.like("%PRES%")


def _decision_tests(policy: Policy) -> list[tuple[str, Column]]:
    """The six exclusion tests of the decision stage, in reporting order."""
    excluded = (F.lit(None).cast("int") if policy.excluded_department_id is None
                else F.lit(policy.excluded_department_id))
    return [
        ("SIN_DEPARTAMENTO", F.col("department_id").isNull()),
        ("DEPTO_EXCLUIDO", F.col("department_id") == excluded),
        ("DEPTO_MENOR_A_3", F.col("dept_employee_count") < 3),
        ("MANAGER_O_DIRECTIVO", F.col("manager_or_exec_flag") == "SI"),
        ("HISTORIAL_RECIENTE", F.col("recent_job_history_flag") == "SI"),
        ("ANTIGUEDAD_INSUFICIENTE", F.col("years_service") < policy.min_years_service),
    ]


def decide(hr: HrTables, policy: Policy = POLICY_3, as_of: dt.date = AS_OF) -> DataFrame:
    """Eligibility, tier percentage and rule per employee, on the diagnosis values."""
    diag = compare_salaries(hr, policy, as_of).withColumn(
        "manager_or_exec_flag", _flag(_manager_or_exec(F.col("job_id"))))
    excluded = F.lit(False)
    for _, test in _decision_tests(policy):
        excluded = excluded | test
    gap = F.col("pct_gap_to_avg")
    pct = (F.when(excluded, dec(0))
           .when(gap >= dec(policy.gap_high_threshold_pct), dec(policy.raise_high_pct))
           .when(gap >= dec(policy.gap_mid_threshold_pct), dec(policy.raise_mid_pct))
           .otherwise(dec(policy.raise_low_pct)))
    rule = (F.when(excluded, F.lit("NO_APLICA"))
            .when(gap >= dec(policy.gap_high_threshold_pct), F.lit("AJUSTE_ALTO"))
            .when(gap >= dec(policy.gap_mid_threshold_pct), F.lit("AJUSTE_MEDIO"))
            .otherwise(F.lit("AJUSTE_BAJO")))
    return diag.select(
        "employee_id", "department_id", "salary", "years_service", "dept_avg_salary",
        "dept_employee_count", "pct_gap_to_avg", "recent_job_history_flag",
        "manager_or_exec_flag",
        F.when(excluded, "NO_ELEGIBLE").otherwise("ELEGIBLE").alias("eligibility_flag"),
        F.when(excluded, "EXCLUIDO").otherwise("NINGUNO").alias("exclusion_reason"),
        pct.cast("decimal(5,2)").alias("adjustment_pct"),
        rule.alias("rule_applied"))


def exclusion_reason(decided: DataFrame, policy: Policy = POLICY_3) -> DataFrame:
    """The first failing exclusion test of every excluded employee."""
    reason = None
    for code, test in _decision_tests(policy):
        reason = F.when(test, F.lit(code)) if reason is None else reason.when(test, F.lit(code))
    return (decided.filter(F.col("eligibility_flag") == "NO_ELEGIBLE")
            .select("employee_id", "department_id", reason.alias("reason_code")))


# --------------------------------------------------------------------------- preview

def preview(hr: HrTables, policy: Policy = POLICY_3, as_of: dt.date = AS_OF) -> DataFrame:
    """Dry run: projected salary of every employee passing the preview filter.

    The mean is taken over passing employees of the department; the gap is
    signed and measured against the mean; the projection is clamped at
    ``cap% * mean`` and so may fall below the current salary.
    """
    hired_by = shift_date(as_of, -12 * policy.min_years_service)
    cutoff = shift_date(as_of, -policy.recent_job_history_months)
    emp = hr.employees.filter(
        F.col("department_id").isNotNull() & F.col("salary").isNotNull()
        & F.col("hire_date").isNotNull() & (F.col("hire_date") <= F.lit(hired_by)))
    if policy.excluded_department_id is not None:
        emp = emp.filter(F.col("department_id") != F.lit(policy.excluded_department_id))
    recent = _recent_history(hr.job_history, "start_date", cutoff)
    passing = emp.join(recent, "employee_id", "left_anti")
    stats = department_stats(passing)
    rows = passing.join(stats, "department_id", "inner")

    n = F.col("dept_n_salary").cast("decimal(11,0)")
    total = F.col("dept_sum")
    sal = F.col("salary")
    # gap >= t  <=>  (sum - n*salary) * 100 >= t * sum, exact on decimals.
    shortfall_pct = ((total - n * sal) * dec(100)).cast("decimal(28,2)")
    high = shortfall_pct >= total * dec(policy.gap_high_threshold_pct)
    mid = shortfall_pct >= total * dec(policy.gap_mid_threshold_pct)
    pct_value = (F.when(high, dec(policy.raise_high_pct))
                 .when(mid, dec(policy.raise_mid_pct)).otherwise(dec(policy.raise_low_pct)))
    tier = F.when(high, "High").when(mid, "Mid").otherwise("Low")
    raised = sal * (dec(100) + pct_value) / dec(100)
    cap = _mean_times(policy.max_salary_vs_avg_pct)
    projected = F.when(raised <= cap, raised).otherwise(cap)
    return rows.select(
        "employee_id", "department_id", "salary",
        _exact_mean().cast(WIDE).alias("dept_avg"),
        F.try_divide(shortfall_pct, total).cast(WIDE).alias("gap_pct"),
        F.concat(F.regexp_replace(pct_value.cast("decimal(5,2)").cast("string"), r"\.?0+$", ""),
                 F.lit("%")).alias("pct_text"),
        projected.cast(WIDE).alias("projected_salary"),
        F.concat(F.lit(f"{policy.label_prefix}-Gap-"), tier).alias("label"))


def preview_totals(previewed: DataFrame) -> DataFrame:
    """One row: employees, total before, total projected and the increment."""
    return previewed.agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum("salary").cast(TOTAL).alias("total_before"),
        F.sum("projected_salary").cast(WIDE).alias("total_after"),
    ).withColumn("total_increment",
                 (F.col("total_after") - F.col("total_before")).cast(WIDE))


def department_caps(hr: HrTables, policy: Policy = POLICY_3) -> DataFrame:
    """Mean, maximum and allowed maximum of every staffed department."""
    stats = department_stats(hr.employees.filter(F.col("department_id").isNotNull()))
    return hr.departments.join(stats, "department_id", "inner").select(
        "department_id", "department_name",
        F.col("dept_n").alias("n_employees"),
        F.round(_exact_mean(), 2).cast(MONEY).alias("avg_salary"),
        F.col("dept_max").cast(MONEY).alias("max_salary"),
        F.round(_mean_times(policy.max_salary_vs_avg_pct), 2).cast(MONEY).alias("allowed_max"))


# --------------------------------------------------------------------------- apply

def change_set(hr: HrTables, policy: Policy = POLICY_3, as_of: dt.date = AS_OF) -> DataFrame:
    """Every employee row with the apply-stage decision attached.

    Adds ``salary_before``, the new ``salary``, ``changed``,
    ``pct_gap_to_avg_before`` and ``rule_applied``.  Update and audit are both
    projections of this one frame, so the audit always sees pre-update values.
    """
    emp = hr.employees
    stats = department_stats(emp)
    cutoff = shift_date(as_of, -policy.recent_job_history_months)
    recent = _recent_history(hr.job_history, "start_date", cutoff).withColumn("_recent", F.lit(True))
    rows = _join_null_safe(emp, stats, ["department_id"], "left").join(recent, "employee_id", "left")

    n = F.col("dept_n_salary").cast("decimal(11,0)")
    total, sal, job = F.col("dept_sum"), F.col("salary"), F.col("job_id")
    dept_ok = F.col("department_id").isNotNull() & (F.col("dept_n") >= 3)
    if policy.excluded_department_id is None:
        dept_ok = dept_ok & F.lit(None).cast("boolean")
    else:
        dept_ok = dept_ok & (F.col("department_id") != F.lit(policy.excluded_department_id))
    below_mean = (sal * n).cast("decimal(24,2)") < total
    below_cap = (sal * n * dec(100)).cast("decimal(27,2)") < total * dec(policy.max_salary_vs_avg_pct)
    tenure = F.months_between(F.lit(as_of), F.col("hire_date"), False) >= F.lit(12.0 * policy.min_years_service)
    job_ok = (~job.isin("AD_PRES", "AD_VP", "AD_ASST")
              & ~(job.like("AD%") & F.col("manager_id").isNull()))
    eligible = (dept_ok & sal.isNotNull() & below_mean & below_cap
                & F.col("hire_date").isNotNull() & tenure & job_ok & F.col("_recent").isNull())
    eligible = F.coalesce(eligible, F.lit(False))
    shortfall_pct = ((total - n * sal) * dec(100)).cast("decimal(28,2)")
    gap = F.round(F.try_divide(shortfall_pct, total), 2)
    pct = (F.when(gap >= dec(policy.gap_high_threshold_pct), dec(policy.raise_high_pct))
           .when(gap >= dec(policy.gap_mid_threshold_pct), dec(policy.raise_mid_pct))
           .otherwise(dec(policy.raise_low_pct)))
    rule = (F.when(gap >= dec(policy.gap_high_threshold_pct), "AJUSTE_ALTO")
            .when(gap >= dec(policy.gap_mid_threshold_pct), "AJUSTE_MEDIO")
            .otherwise("AJUSTE_BAJO"))
    new_salary = F.round(sal * (dec(100) + pct) / dec(100), 2).cast(MONEY)
    cols = [c for c in emp.columns if c != "salary"]
    return rows.select(
        *cols,
        F.col("salary").alias("salary_before"),
        F.when(eligible, new_salary).otherwise(sal).cast(MONEY).alias("salary"),
        eligible.alias("changed"),
        F.when(eligible, gap).cast("decimal(9,2)").alias("pct_gap_to_avg_before"),
        F.when(eligible, rule).alias("rule_applied"))


class Applied(NamedTuple):
    """A stored change set and how many salaries it changes."""

    changes: DataFrame
    n_changed: int


def write_changes(changes: DataFrame, path: str) -> Applied:
    """Store a change set; changed rows are counted while they are written."""
    seen = Observation()
    (changes.observe(seen, F.count_if("changed").alias("n_changed"))
     .write.mode("errorifexists").parquet(path))
    return Applied(changes.sparkSession.read.parquet(path), seen.get["n_changed"])


def candidate_employees(changes: DataFrame, employee_columns: list[str]) -> DataFrame:
    """The employees table after the update, in its own column order."""
    return changes.select(*employee_columns)


def audit_rows(changes: DataFrame, policy: Policy, tag: str, user: str, at: dt.datetime,
               first_id: int = 1) -> DataFrame:
    """One audit row per changed salary, ids dense from ``first_id`` in employee order."""
    changed = changes.filter(F.col("changed")).select(
        "employee_id", "department_id", "salary_before", "salary",
        "pct_gap_to_avg_before", "rule_applied")
    numbered = positions_within(changed, [], [F.col("employee_id").asc()], name="_pos")
    return numbered.select(
        (F.col("_pos") + F.lit(first_id - 1)).alias("audit_id"),
        F.lit(tag).alias("execution_tag"),
        F.lit(policy.variant_id).alias("variant_id"),
        "employee_id", "department_id",
        F.col("salary_before").cast(MONEY).alias("salary_before"),
        F.col("salary").cast(MONEY).alias("salary_after"),
        "pct_gap_to_avg_before", "rule_applied",
        F.lit(user).alias("executed_by"),
        ntz_literal(at).alias("executed_at"),
        F.concat(F.lit(f"{policy.variant_name}: "), F.col("rule_applied")).alias("notes"))


def validate_caps(changes: DataFrame, audit: DataFrame, policy: Policy = POLICY_3,
                  scope: str = "department") -> DataFrame:
    """Check employees against ``round(new mean * cap%, 2)`` after the update.

    ``scope="department"`` checks everyone in a department with an audit row;
    ``scope="changed"`` checks only the audited employees.  The mean is always
    taken over the whole candidate department.
    """
    # Employees without a department are never checked; dropping them first
    # keeps their NULL key out of every shuffle below.
    candidate = (changes.filter(F.col("department_id").isNotNull())
                 .select("employee_id", "department_id", "salary_before", "salary"))
    stats = department_stats(candidate)
    touched = audit.select("department_id").distinct()
    if scope == "department":
        rows = candidate.join(touched, "department_id", "left_semi")
    elif scope == "changed":
        rows = candidate.join(audit.select("employee_id"), "employee_id", "left_semi")
    else:
        raise ValueError(f"unknown scope {scope!r}")
    rows = rows.join(stats, "department_id", "inner")
    allowed = F.round(_mean_times(policy.max_salary_vs_avg_pct), 2).cast(MONEY)
    ok = F.coalesce(F.col("salary") <= allowed, F.lit(False))
    return rows.select(
        "employee_id", "department_id",
        F.col("salary_before").alias("original_salary"), "salary",
        allowed.alias("allowed_max"),
        F.when(ok, "CUMPLE").otherwise("INCUMPLE").alias("status"))


def gate(validation: DataFrame, audit: DataFrame) -> DataFrame:
    """One-row verdict: accept when there are changes and no violations."""
    # One aggregate over both inputs: each audit row counts a change, each
    # failing validation row a violation.
    marks = audit.select(F.lit(1).alias("c"), F.lit(0).alias("v")).unionByName(
        validation.select(F.lit(0).alias("c"),
                          F.when(F.col("status") == "INCUMPLE", 1).otherwise(0).alias("v")))
    row = marks.agg(F.sum("c").cast("long").alias("n_changes"),
                    F.sum("v").cast("long").alias("n_violations")).select(
        F.coalesce("n_changes", F.lit(0).cast("long")).alias("n_changes"),
        F.coalesce("n_violations", F.lit(0).cast("long")).alias("n_violations"))
    accepted = (F.col("n_changes") > 0) & (F.col("n_violations") == 0)
    return row.select(
        "n_changes", "n_violations",
        F.when(accepted, "ACEPTADO").otherwise("RECHAZADO").alias("verdict"),
        F.when(F.col("n_violations") > 0, "VIOLACIONES")
         .when(F.col("n_changes") == 0, "SIN_CAMBIOS").otherwise("OK").alias("reason"))


# --------------------------------------------------------------------------- publish

class RunResult(NamedTuple):
    run_dir: str
    accepted: bool
    reason: str
    n_changes: int
    n_violations: int


def _committed_runs(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(
            "run_dir string, execution_tag string, variant_id int, committed_at timestamp_ntz, seq long"
        ).option("recursiveFileLookup", "true").json(f"{root}/commits")
    except AnalysisException:
        return None


def published_employees(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The employees table as last published under ``root``, else ``base``."""
    commits = _committed_runs(spark, root)
    if commits is None:
        return base
    last = commits.orderBy(F.desc("seq")).limit(1).collect()
    if not last:
        return base
    return spark.read.parquet(f"{last[0]['run_dir']}/employees")


def published_audit(spark: SparkSession, root: str) -> DataFrame | None:
    """Audit rows of every published run under ``root``, or None when nothing is published."""
    commits = _committed_runs(spark, root)
    if commits is None:
        return None
    dirs = [r["run_dir"] for r in commits.select("run_dir").collect()]
    if not dirs:
        return None
    # Run folders are separate tables, so they are read one by one.
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{d}/audit") for d in dirs])


def policy_job(spark: SparkSession, data_dir: str, variant_id: int = 3) -> DataFrame:
    """The stored row of one salary-adjustment variant; fails unless exactly one matches."""
    found = spark.read.parquet(f"{data_dir}/adjust_policies.parquet").filter(
        F.col("variant_id") == variant_id)
    count = found.count()
    if count != 1:
        raise ValueError(f"policy {variant_id}: expected one row, found {count}")
    return found


def _validate_inputs(employees: DataFrame, policy: Policy) -> None:
    if not (policy.gap_high_threshold_pct >= policy.gap_mid_threshold_pct >= 0):
        raise ValueError("policy thresholds must satisfy high >= mid >= 0")
    if policy.max_salary_vs_avg_pct <= 0:
        raise ValueError("policy cap must be positive")
    dupes = (employees.groupBy("employee_id").count().filter(F.col("count") > 1)
             .limit(1).count())
    if dupes:
        raise ValueError("employee_id repeats in the employees table")


def run_adjustment(spark: SparkSession, hr: HrTables, root: str, policy: Policy = POLICY_3,
                   tag: str = RUN_TAG, user: str = RUN_USER, at: dt.datetime = RUN_AT,
                   as_of: dt.date = AS_OF, scope: str = "department") -> RunResult:
    """Apply, audit, validate and publish one run under ``root``.

    Salaries and audit are written under one new run folder; the run becomes
    visible only when its commit record is written, after both writes and an
    accepting gate.  A rejected or failed run leaves earlier publications as
    they were.  A tag that is already published makes the call a no-op.
    """
    commits = _committed_runs(spark, root)
    if commits is not None:
        prior = commits.filter((F.col("execution_tag") == tag)
                               & (F.col("variant_id") == policy.variant_id)).limit(1).collect()
        if prior:
            return RunResult(prior[0]["run_dir"], True, "YA_PUBLICADO", 0, 0)
    current = published_employees(spark, root, hr.employees)
    _validate_inputs(current, policy)
    source = HrTables(current, hr.departments, hr.job_history)

    run_dir = f"{root}/runs/{new_run_dir(spark, 'adjust').rsplit('/', 1)[-1]}"
    employee_columns = current.columns
    changes = change_set(source, policy, as_of)
    # The change set is written once; update, audit and validation read it back,
    # so all three see the same pre-update values even if a task is retried.
    changes = write_changes(changes, f"{run_dir}/changes").changes
    first_id = 1
    prior_audit = published_audit(spark, root)
    if prior_audit is not None:
        first_id = (prior_audit.agg(F.max("audit_id")).first()[0] or 0) + 1
    audit = audit_rows(changes, policy, tag, user, at, first_id)
    audit.write.mode("errorifexists").partitionBy("execution_tag").parquet(f"{run_dir}/audit")
    audit = spark.read.parquet(f"{run_dir}/audit")
    validation = validate_caps(changes, audit, policy, scope)
    verdict = gate(validation, audit).first()
    accepted = verdict["verdict"] == "ACEPTADO"
    if accepted:
        candidate_employees(changes, employee_columns).write.mode("errorifexists").parquet(
            f"{run_dir}/employees")
        seq = 0 if commits is None else (commits.agg(F.max("seq")).first()[0] or 0) + 1
        record = spark.createDataFrame(
            [(run_dir, tag, policy.variant_id, dt.datetime.now(), seq)],
            "run_dir string, execution_tag string, variant_id int, committed_at timestamp_ntz, seq long")
        record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/{seq:012d}")
    return RunResult(run_dir, accepted, verdict["reason"], verdict["n_changes"],
                     verdict["n_violations"])


# --------------------------------------------------------------------------- reports

def _empty_audit(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "audit_id long, execution_tag string, variant_id int, employee_id long, "
            "department_id int, salary_before decimal(12,2), salary_after decimal(12,2), "
            "pct_gap_to_avg_before decimal(9,2), rule_applied string, executed_by string, "
            "executed_at timestamp_ntz, notes string")


def run_audit(spark: SparkSession, root: str, tag: str, variant_id: int) -> DataFrame:
    """Published audit rows of one run tag and variant (empty when none)."""
    audit = published_audit(spark, root)
    if audit is None:
        audit = _empty_audit(spark)
    return audit.filter((F.col("execution_tag") == tag) & (F.col("variant_id") == variant_id))


def status(audit: DataFrame, tag: str, variant_id: int) -> DataFrame:
    """Confirmed or rolled back, judged by the audit rows of the run."""
    rows = audit.filter((F.col("execution_tag") == tag) & (F.col("variant_id") == variant_id))
    return rows.agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum(F.col("salary_after") - F.col("salary_before")).cast(TOTAL).alias("total_increment"),
    ).select(
        F.lit(tag).alias("execution_tag"), F.lit(variant_id).alias("variant_id"),
        F.when(F.col("n_changes") > 0, "CONFIRMADO").otherwise("REVERTIDO").alias("status"),
        "n_changes", "total_increment")


def impacted(audit: DataFrame, hr: HrTables) -> DataFrame:
    """Changed employees with names, department and increase."""
    names = hr.employees.select("employee_id", "first_name", "last_name")
    depts = hr.departments.select("department_id", "department_name")
    inc = F.col("salary_after") - F.col("salary_before")
    return (audit.join(names, "employee_id", "inner").join(depts, "department_id", "left")
            .select("employee_id", "first_name", "last_name", "department_id", "department_name",
                    "salary_before", "salary_after", inc.cast(MONEY).alias("increment"),
                    F.round(F.try_divide(inc * dec(100), F.nullif(F.col("salary_before"), dec(0))),
                            2).cast("decimal(9,2)").alias("pct_increase")))


def cost_summary(audit: DataFrame) -> DataFrame:
    """One row: count, totals, unweighted mean percentage increase, first time and user."""
    pct = F.try_divide((F.col("salary_after") - F.col("salary_before")) * dec(100),
                       F.nullif(F.col("salary_before"), dec(0)))
    return audit.agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum("salary_before").cast(TOTAL).alias("total_before"),
        F.sum("salary_after").cast(TOTAL).alias("total_after"),
        F.sum(F.col("salary_after") - F.col("salary_before")).cast(TOTAL).alias("total_increment"),
        F.round(F.try_divide(F.sum(pct), F.count(pct).cast("decimal(20,0)")), 2)
         .cast("decimal(9,2)").alias("avg_pct_increase"),
        F.min("executed_at").alias("first_executed_at"),
        F.max("executed_by").alias("executed_by"))


def cap_report(audit: DataFrame, hr: HrTables, policy: Policy) -> DataFrame:
    """Each changed salary against its department's current mean, maximum and cap."""
    emp = hr.employees
    stats = department_stats(emp.filter(F.col("department_id").isNotNull()))
    names = emp.select("employee_id", F.concat_ws(" ", "first_name", "last_name").alias("employee_name"))
    depts = hr.departments.select("department_id", "department_name")
    rows = (audit.join(names, "employee_id", "inner").join(depts, "department_id", "inner")
            .join(stats, "department_id", "inner"))
    after = F.col("salary_after")
    max_allowed = F.round(_mean_times(policy.max_salary_vs_avg_pct), 2).cast(MONEY)
    pct_of_avg = F.round(F.try_divide(after * F.col("dept_n_salary").cast("decimal(20,0)") * dec(100),
                                      F.col("dept_sum")), 2)
    return rows.select(
        "employee_id", "employee_name", "department_id", "department_name", "salary_after",
        F.round(_exact_mean(), 2).cast(MONEY).alias("dept_avg"),
        F.col("dept_max").cast(MONEY).alias("dept_max"),
        max_allowed.alias("max_allowed"),
        pct_of_avg.cast("decimal(9,2)").alias("pct_of_avg"),
        F.when(after <= max_allowed, "CUMPLE TOPE").otherwise("INCUMPLE TOPE").alias("cap_status"),
        F.when(after <= F.col("dept_max"), "NO SUPERA MÁXIMO")
         .when(after <= max_allowed, "SUPERA MÁXIMO PERO DENTRO DE TOPE")
         .otherwise("SUPERA MÁXIMO Y TOPE").alias("max_status"))


def audit_report(audit: DataFrame) -> DataFrame:
    """Audit rows in id order with money and time as text."""
    numbered = positions_within(audit, [], [F.col("audit_id").asc()], name="position")
    return numbered.select(
        "position", "audit_id", "employee_id", "rule_applied",
        format_money("salary_before").alias("salary_before_text"),
        format_money("salary_after").alias("salary_after_text"),
        "executed_by", format_time("executed_at").alias("executed_at_text"))


# --------------------------------------------------------------------------- table jobs

def diagnose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis of every employee under policy 3 at the business date."""
    return diagnose(read_hr(spark, data_dir))


def decide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-3 eligibility and tier of every employee."""
    return decide(read_hr(spark, data_dir))


def exclusion_reason_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First exclusion reason of every employee excluded under policy 3."""
    return exclusion_reason(decide(read_hr(spark, data_dir)))


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-3 dry run, one row per passing employee."""
    return preview(read_hr(spark, data_dir))


def preview_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the policy-3 dry run."""
    return preview_totals(preview(read_hr(spark, data_dir)))


def department_caps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and 118% cap of each staffed department."""
    return department_caps(read_hr(spark, data_dir))


def _write_changes(spark: SparkSession, hr: HrTables, policy: Policy) -> DataFrame:
    return write_changes(change_set(hr, policy), f"{new_run_dir(spark, 'adjust-candidate')}/changes").changes


def apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate employees after policy 3, written to a new location; logs how many changed."""
    path = f"{new_run_dir(spark, 'adjust-candidate')}/changes"
    changes, n_changed = write_changes(change_set(read_hr(spark, data_dir), POLICY_3), path)
    log.info("%d salaries changed in %s", n_changed, path)
    return changes.select("employee_id", "department_id", "salary_before", "salary", "changed")


def audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the policy-3 candidate update, appended under the run tag."""
    changes = _write_changes(spark, read_hr(spark, data_dir), POLICY_3)
    out = new_run_dir(spark, "adjust-audit")
    audit_rows(changes, POLICY_3, RUN_TAG, RUN_USER, RUN_AT).write.mode("append") \
        .partitionBy("execution_tag").parquet(out)
    return spark.read.parquet(out).select(
        "audit_id", "execution_tag", "variant_id", "employee_id", "department_id",
        "salary_before", "salary_after", "pct_gap_to_avg_before", "rule_applied",
        "executed_by", "executed_at", "notes")


def validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap check of every employee in a department touched by the policy-3 update."""
    changes = _write_changes(spark, read_hr(spark, data_dir), POLICY_3)
    audit = changes.filter("changed")
    return validate_caps(changes, audit, POLICY_3, "department")


def gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the policy-3 run with the whole-department check."""
    changes = _write_changes(spark, read_hr(spark, data_dir), POLICY_3)
    audit = changes.filter("changed")
    return gate(validate_caps(changes, audit, POLICY_3, "department"), audit)


def gate_changed_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the policy-3 run checking only the changed employees."""
    changes = _write_changes(spark, read_hr(spark, data_dir), POLICY_3)
    audit = changes.filter("changed")
    return gate(validate_caps(changes, audit, POLICY_3, "changed"), audit)


def _published_run(spark: SparkSession, data_dir: str, policy: Policy,
                   scope: str = "department"):
    hr = read_hr(spark, data_dir)
    root = new_run_dir(spark, "adjust-publish")
    run_adjustment(spark, hr, root, policy, scope=scope)
    return hr, root


# The post-run reports describe an accepted run of the relaxed policy 1.  On
# real tables a department check can still reject it (an employee with no
# salary counts as a violation, and a rare salary may exceed five times its
# department mean), so these reports publish the run with the cap checked on
# the changed employees only.
REPORT_SCOPE = "changed"


def run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole policy-3 job; returns the employees table as published."""
    hr, root = _published_run(spark, data_dir, POLICY_3)
    return published_employees(spark, root, hr.employees)


def status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed or rolled back status of the policy-3 run."""
    _, root = _published_run(spark, data_dir, POLICY_3)
    return status(run_audit(spark, root, RUN_TAG, POLICY_3.variant_id), RUN_TAG,
                  POLICY_3.variant_id)


def impacted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees changed by the published policy-1 run."""
    hr, root = _published_run(spark, data_dir, POLICY_1, REPORT_SCOPE)
    return impacted(run_audit(spark, root, RUN_TAG, POLICY_1.variant_id), hr)


def cost_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost summary of the published policy-1 run."""
    _, root = _published_run(spark, data_dir, POLICY_1, REPORT_SCOPE)
    return cost_summary(run_audit(spark, root, RUN_TAG, POLICY_1.variant_id))


def cap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap statuses of each salary changed by the published policy-1 run."""
    hr, root = _published_run(spark, data_dir, POLICY_1, REPORT_SCOPE)
    current = HrTables(published_employees(spark, root, hr.employees), hr.departments,
                       hr.job_history)
    return cap_report(run_audit(spark, root, RUN_TAG, POLICY_1.variant_id), current, POLICY_1)


def audit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted audit rows of the published policy-1 run."""
    _, root = _published_run(spark, data_dir, POLICY_1, REPORT_SCOPE)
    return audit_report(run_audit(spark, root, RUN_TAG, POLICY_1.variant_id))
