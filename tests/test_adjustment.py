"""Salary-adjustment stages on hand-worked departments (all rows made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salaria.plans import adjustment as A
from salaria.sources import tables as T


def _hr(spark, salaries_by_dept, extra=()):
    rows, i = [], 1
    for dept, salaries in salaries_by_dept.items():
        for s in salaries:
            rows.append((i, f"Nombre{i}", f"Apellido{i}", f"E{i}", None, dt.date(2010, 1, 1),
                         "IT_PROG", None if s is None else D(s), None, 999, dept))
            i += 1
    rows.extend(extra)
    emp = spark.createDataFrame(rows, T.EMPLOYEES)
    depts = spark.createDataFrame([(d, f"Depto {d}", None, 1) for d in salaries_by_dept if d],
                                  T.DEPARTMENTS)
    jh = spark.createDataFrame([], T.JOB_HISTORY)
    return A.HrTables(emp, depts, jh)


def _by_salary(df, col):
    return sorted(r[col] for r in df.collect())


def test_case_accepted(spark, scratch):
    hr = _hr(spark, {10: ["4000", "4600", "4900", "5700", "5800"]})
    preview = A.preview(hr)
    assert _by_salary(preview, "projected_salary") == [D(v) for v in ("4280", "4784", "4998", "5814", "5900")]
    changes = A.change_set(hr)
    assert _by_salary(changes, "salary") == [D(v) for v in ("4280", "4784", "4998", "5700", "5800")]
    audit = A.audit_rows(changes, A.POLICY_3, "T", "U", A.RUN_AT)
    validation = A.validate_caps(changes, audit)
    assert {r.allowed_max for r in validation.collect()} == {D("6032.63")}
    verdict = A.gate(validation, audit).first()
    assert (verdict.n_changes, verdict.n_violations, verdict.verdict, verdict.reason) == (
        3, 0, "ACEPTADO", "OK")
    root = f"{scratch}/pub"
    result = A.run_adjustment(spark, hr, root, A.POLICY_3, tag="T")
    assert result.accepted
    published = A.published_employees(spark, root, hr.employees)
    audit_pub = A.run_audit(spark, root, "T", 3)
    increment = sum(r.salary_after - r.salary_before for r in audit_pub.collect())
    before = sum(r.salary for r in hr.employees.collect())
    after = sum(r.salary for r in published.collect())
    assert increment == D("562") == after - before
    status = A.status(audit_pub, "T", 3).first()
    assert (status.status, status.n_changes, status.total_increment) == ("CONFIRMADO", 3, D("562"))
    again = A.run_adjustment(spark, hr, root, A.POLICY_3, tag="T")
    assert again.reason == "YA_PUBLICADO"
    assert A.run_audit(spark, root, "T", 3).count() == 3


def test_case_rejected_by_department_scope(spark, scratch):
    hr = _hr(spark, {20: ["3000", "3000", "9000"]})
    changes = A.change_set(hr)
    audit = A.audit_rows(changes, A.POLICY_3, "T", "U", A.RUN_AT)
    dept = A.gate(A.validate_caps(changes, audit, scope="department"), audit).first()
    changed = A.gate(A.validate_caps(changes, audit, scope="changed"), audit).first()
    assert (dept.verdict, dept.reason) == ("RECHAZADO", "VIOLACIONES")
    assert (changed.verdict, changed.reason) == ("ACEPTADO", "OK")
    assert {r.allowed_max for r in A.validate_caps(changes, audit).collect()} == {D("6065.20")}
    root = f"{scratch}/pub"
    assert not A.run_adjustment(spark, hr, root, A.POLICY_3, tag="T").accepted
    assert sorted(r.salary for r in A.published_employees(spark, root, hr.employees).collect()) == [
        D("3000"), D("3000"), D("9000")]
    assert A.status(A.run_audit(spark, root, "T", 3), "T", 3).first().status == "REVERTIDO"


def test_case_no_changes(spark):
    hr = _hr(spark, {30: ["5000", "5000", "5000"]})
    changes = A.change_set(hr)
    audit = A.audit_rows(changes, A.POLICY_3, "T", "U", A.RUN_AT)
    verdict = A.gate(A.validate_caps(changes, audit), audit).first()
    assert (verdict.n_changes, verdict.verdict, verdict.reason) == (0, "RECHAZADO", "SIN_CAMBIOS")
    assert _by_salary(A.preview(hr), "projected_salary") == [D("5100")] * 3


def test_decide_thresholds_and_reasons(spark):
    # A manager, a recent hire, a two-person department and a missing department.
    extra = [(900, "X", "Y", "E900", None, dt.date(2010, 1, 1), "SA_MAN", D("1000"), None, 1, 10),
             (901, "X", "Y", "E901", None, dt.date(2025, 1, 1), "IT_PROG", D("1000"), None, 1, 10),
             (902, "X", "Y", "E902", None, None, "IT_PROG", D("1000"), None, 1, None)]
    hr = _hr(spark, {10: ["1000", "1240", "1120", "1120", "1000"], 50: ["1", "2"]}, extra)
    decided = {r.employee_id: r for r in A.decide(hr).collect()}
    # Department 10 mean: 7480 / 7 = 1068.57; gap of 1000 is 6.857 -> 6.86 percent.
    assert decided[1].dept_avg_salary == D("1068.57")
    assert decided[1].pct_gap_to_avg == D("6.86") and decided[1].rule_applied == "AJUSTE_MEDIO"
    assert decided[2].pct_gap_to_avg == D("0.00") and decided[2].rule_applied == "AJUSTE_BAJO"
    reasons = {r.employee_id: r.reason_code for r in A.exclusion_reason(A.decide(hr)).collect()}
    assert reasons[6] == "DEPTO_MENOR_A_3"
    assert reasons[900] == "MANAGER_O_DIRECTIVO"
    assert reasons[901] == "ANTIGUEDAD_INSUFICIENTE"
    assert reasons[902] == "SIN_DEPARTAMENTO"


def test_gap_thresholds_exact(spark):
    # Mean 1250: salary 1100 is exactly 12% below it, 1175 exactly 6% below.
    hr = _hr(spark, {10: ["1100", "1175", "1475", "1250"]})
    preview = {r.salary: r for r in A.preview(hr).collect()}
    assert preview[D("1100")].label == "V3-Gap-High" and preview[D("1100")].pct_text == "7%"
    assert preview[D("1175")].label == "V3-Gap-Mid"
    changes = {r.salary_before: r for r in A.change_set(hr).collect()}
    assert changes[D("1100")].rule_applied == "AJUSTE_ALTO"
    assert changes[D("1175")].rule_applied == "AJUSTE_MEDIO"
    assert not changes[D("1250")].changed


def test_reports(spark, scratch):
    hr = _hr(spark, {10: ["4000", "4600", "4900", "5700", "5800"]})
    root = f"{scratch}/pub"
    A.run_adjustment(spark, hr, root, A.POLICY_1, tag="T")
    audit = A.run_audit(spark, root, "T", 1)
    summary = A.cost_summary(audit).first()
    assert (summary.n_changes, summary.total_increment) == (3, D("562.00"))
    report = A.audit_report(audit).orderBy("position").collect()
    assert [r.salary_before_text for r in report] == ["4,000.00", "4,600.00", "4,900.00"]
    assert [r.position for r in report] == [1, 2, 3]
    current = A.HrTables(A.published_employees(spark, root, hr.employees), hr.departments,
                         hr.job_history)
    caps = A.cap_report(audit, current, A.POLICY_1).collect()
    assert {r.cap_status for r in caps} == {"CUMPLE TOPE"}
    assert {r.max_status for r in caps} == {"NO SUPERA MÁXIMO"}
    impacted = {r.employee_id: r for r in A.impacted(audit, hr).collect()}
    assert impacted[1].increment == D("280.00") and impacted[1].pct_increase == D("7.00")
    empty = A.cost_summary(audit.limit(0)).first()
    assert empty.n_changes == 0 and empty.total_before is None


def test_adjust_policy_fetches_exactly_one_variant(spark):
    policies = A.policy_frame(spark)
    assert A.adjust_policy(policies, 3) == A.POLICY_3
    assert A.adjust_policy(policies, 1).max_salary_vs_avg_pct == D("500")
    with pytest.raises(ValueError, match="found 0"):
        A.adjust_policy(policies, 7)
    with pytest.raises(ValueError, match="found 2"):
        A.adjust_policy(policies.unionByName(policies.filter("variant_id = 3")), 3)


def test_validation_skips_employees_without_department(spark):
    hr = _hr(spark, {10: ["4000", "4600", "4900", "5700", "5800"], None: ["100", None]})
    changes = A.change_set(hr)
    audit = A.audit_rows(changes, A.POLICY_3, "T", "U", A.RUN_AT)
    for scope in ("department", "changed"):
        rows = A.validate_caps(changes, audit, scope=scope).collect()
        assert all(r.department_id == 10 for r in rows)
        assert A.gate(A.validate_caps(changes, audit, scope=scope), audit).first().verdict == "ACEPTADO"
    assert len(A.validate_caps(changes, audit).collect()) == 5


def test_changes_are_counted_while_written(spark, sf0001, scratch):
    applied = A.write_changes(A.change_set(A.read_hr(spark, sf0001)), f"{scratch}/changes")
    assert applied.n_changed == applied.changes.filter("changed").count() > 0


def test_a_policy_must_match_exactly_once(spark, sf0001, scratch):
    policies = spark.read.parquet(f"{sf0001}/adjust_policies.parquet")
    policies.union(policies.filter("variant_id = 2")).write.parquet(f"{scratch}/adjust_policies.parquet")
    assert A.policy_job(spark, scratch, 3).count() == 1
    for variant, found in ((2, 2), (99, 0)):
        with pytest.raises(ValueError, match=f"found {found}"):
            A.policy_job(spark, scratch, variant)
