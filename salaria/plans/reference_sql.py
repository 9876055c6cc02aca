"""Independent DuckDB SQL for queries whose results can be stated exactly.

Each file in ``sql/`` is named for what it computes and runs over the input
tables registered as views under their own names.  The per-period payroll
queries share one computation in integer cents (``payroll_components.sql``)
and differ only in their projection.  Tests compare the Spark jobs with these
statements.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


# Query name -> SQL file computing the same result.
QUERY_SQL_FILES = {
    "adjust_diagnose": "department_diagnosis",
    "adjust_department_caps": "department_caps",
    "salary_rank_department": "salary_ranks",
    "top_k_salaries": "top_salaries",
    "empty_departments": "empty_departments",
    "require_rows": "employees_per_department",
    "assign_ids": "sanction_ids",
    "hire_date_calendar": "hire_date_calendar",
    "doc_group_sum": "market_totals",
    "doc_match_path": "colombian_houses",
    "doc_elem_match": "amenity_matches",
    "doc_find_amenities": "apartments_with_tv_or_wifi",
    "doc_find_market_year": "market_year_listings",
    "listings_load": "listing_checks",
    "player_docs_ingest": "player_documents",
    "doc_insert_many": "player_collection",
    "hours_late_entries": "late_time_clock_rows",
    "hours_stream_totals": "hours_by_employee_period_type",
    "adjust_preview": "preview_projection",
    "pay_parameters": "payroll_parameters",
    "hr_load_validate": "hr_row_checks",
    "pay_load_validate": "payroll_row_checks",
}

REFERENCE_SQL = {query: _read(name) for query, name in QUERY_SQL_FILES.items()}


def _money(cents: str, gate: str | None = None) -> str:
    """Cents as ``decimal(12,2)``; NULL when the value (or the gating value) does not fit."""
    fits = f"abs({cents}) < 1000000000000"
    if gate:
        fits += f" AND abs({gate}) < 1000000000000"
    return f"CASE WHEN {fits} THEN CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END"


# Per-query projections over the shared payroll computation (payroll_components.sql).
_PAYROLL_PROJECTIONS = {
    "pay_base": ["id_empleado", "k AS tipo_contrato",
                 "CAST(n_hours AS DECIMAL(17,2)) AS normal_hours", f"{_money('base_c')} AS base_q"],
    "pay_premiums": ["id_empleado", "CAST(night_hours AS DECIMAL(17,2)) AS night_hours",
                     "CAST(sunday_hours AS DECIMAL(17,2)) AS sunday_hours",
                     "CAST(sunday_night_hours AS DECIMAL(17,2)) AS sunday_night_hours",
                     f"{_money('prem_c')} AS premiums"],
    "pay_seniority_bonus": ["id_empleado", "CAST(years AS INTEGER) AS years_service",
                            "CAST(recent AS BIGINT) AS recent_sanctions", f"{_money('bonus_c')} AS bonus"],
    "pay_transport": ["id_empleado",
                      "CAST(CAST(monthly_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_pay",
                      f"{_money('transport_c')} AS transport"],
    "pay_site_bonus": ["id_empleado", "cod_sede", f"{_money('site_c')} AS site_bonus"],
    "pay_gross": ["id_empleado", f"{_money('base_c')} AS base_q", f"{_money('prem_c')} AS premiums",
                  f"{_money('bonus_c')} AS bonus", f"{_money('transport_c')} AS transport",
                  f"{_money('site_c')} AS site_bonus", f"{_money('gross_c')} AS gross"],
    "pay_deductions": ["id_empleado", f"{_money('gross_c')} AS gross",
                       f"{_money('health_c', 'gross_c')} AS health",
                       f"{_money('pension_c', 'gross_c')} AS pension",
                       f"{_money('sol_c', 'gross_c')} AS solidarity",
                       f"{_money('garnish_c', 'gross_c')} AS garnishment",
                       f"{_money('loans_c', 'gross_c')} AS loans",
                       f"{_money('vol_c', 'gross_c')} AS voluntary",
                       f"{_money('total_c', 'gross_c')} AS total_deductions"],
    "pay_social_security": ["id_empleado", "k AS tipo_contrato", f"{_money('gross_c')} AS gross",
                            f"{_money('health_c', 'gross_c')} AS health",
                            f"{_money('pension_c', 'gross_c')} AS pension"],
    "pay_net": ["id_empleado", f"{_money('gross_c')} AS gross",
                f"{_money('garnish_net_c', 'gross_c')} AS garnishment",
                f"{_money('loans_net_c', 'gross_c')} AS loans",
                f"{_money('total_net_c', 'gross_c')} AS total_deductions",
                f"{_money('gross_c - total_net_c', 'gross_c')} AS net",
                "coalesce(drop_l, false) AS alert"],
}

# Every employee's half-month pay components in integer cents; other payroll SQL builds on it.
PAYROLL_COMPONENTS_SQL = _read("payroll_components")
_COMPONENTS = PAYROLL_COMPONENTS_SQL
for _query, _cols in _PAYROLL_PROJECTIONS.items():
    REFERENCE_SQL[_query] = (f"WITH components AS ({_COMPONENTS})\nSELECT "
                             + ", ".join(_cols) + " FROM components")


def _cents_money(cents: str, type_: str = "DECIMAL(12,2)") -> str:
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS {type_})"


_CHANGES = _read("adjustment_changes")
_STATUS = "CASE WHEN new_sc IS NOT NULL AND new_sc <= allowed_c THEN 'CUMPLE' ELSE 'INCUMPLE' END"
REFERENCE_SQL["adjust_apply"] = (
    f"WITH changes AS ({_CHANGES})\nSELECT employee_id, department_id, salary AS salary_before, "
    f"{_cents_money('new_sc')} AS salary, changed FROM changes")
REFERENCE_SQL["adjust_validate"] = (
    f"WITH changes AS ({_CHANGES})\nSELECT employee_id, department_id, salary AS original_salary, "
    f"{_cents_money('new_sc')} AS salary, {_cents_money('allowed_c')} AS allowed_max, "
    f"{_STATUS} AS status FROM changes WHERE touched AND department_id IS NOT NULL")
_VERDICT = (
    "SELECT n_changes, n_violations, "
    "CASE WHEN n_changes > 0 AND n_violations = 0 THEN 'ACEPTADO' ELSE 'RECHAZADO' END AS verdict, "
    "CASE WHEN n_violations > 0 THEN 'VIOLACIONES' WHEN n_changes = 0 THEN 'SIN_CAMBIOS' ELSE 'OK' END "
    "AS reason FROM counts")
REFERENCE_SQL["adjust_gate"] = (
    f"WITH changes AS ({_CHANGES}), counts AS (SELECT CAST(count(*) FILTER (WHERE changed) AS BIGINT) "
    f"AS n_changes, CAST(count(*) FILTER (WHERE touched AND department_id IS NOT NULL "
    f"AND {_STATUS} = 'INCUMPLE') AS BIGINT) AS n_violations FROM changes)\n{_VERDICT}")
REFERENCE_SQL["adjust_gate_changed_scope"] = (
    f"WITH changes AS ({_CHANGES}), counts AS (SELECT CAST(count(*) FILTER (WHERE changed) AS BIGINT) "
    f"AS n_changes, CAST(count(*) FILTER (WHERE changed AND {_STATUS} = 'INCUMPLE') AS BIGINT) "
    f"AS n_violations FROM changes)\n{_VERDICT}")

_DIAGNOSIS = _read("department_diagnosis")
_EXCLUDED = ("(department_id IS NULL OR department_id = 100 OR dept_employee_count < 3 "
             "OR manager_or_exec_flag = 'SI' OR recent_job_history_flag = 'SI' OR years_service < 4)")
_DECIDED = (
    f"WITH diag AS ({_DIAGNOSIS}), flagged AS (SELECT *, CASE WHEN job_id LIKE '%MAN' OR job_id LIKE '%MGR' "
    f"OR job_id LIKE '%VP%' OR job_id LIKE '%PRES%' THEN 'SI' ELSE 'NO' END AS manager_or_exec_flag "
    f"FROM diag)")
REFERENCE_SQL["adjust_decide"] = (
    f"{_DECIDED}\nSELECT employee_id, department_id, salary, years_service, dept_avg_salary, "
    f"dept_employee_count, pct_gap_to_avg, recent_job_history_flag, manager_or_exec_flag, "
    f"CASE WHEN {_EXCLUDED} THEN 'NO_ELEGIBLE' ELSE 'ELEGIBLE' END AS eligibility_flag, "
    f"CASE WHEN {_EXCLUDED} THEN 'EXCLUIDO' ELSE 'NINGUNO' END AS exclusion_reason, "
    f"CAST(CASE WHEN {_EXCLUDED} THEN 0 WHEN pct_gap_to_avg >= 12 THEN 7 WHEN pct_gap_to_avg >= 6 THEN 4 "
    f"ELSE 2 END AS DECIMAL(5,2)) AS adjustment_pct, "
    f"CASE WHEN {_EXCLUDED} THEN 'NO_APLICA' WHEN pct_gap_to_avg >= 12 THEN 'AJUSTE_ALTO' "
    f"WHEN pct_gap_to_avg >= 6 THEN 'AJUSTE_MEDIO' ELSE 'AJUSTE_BAJO' END AS rule_applied FROM flagged")
REFERENCE_SQL["adjust_exclusion_reason"] = (
    f"{_DECIDED}\nSELECT employee_id, department_id, CASE WHEN department_id IS NULL THEN 'SIN_DEPARTAMENTO' "
    f"WHEN department_id = 100 THEN 'DEPTO_EXCLUIDO' WHEN dept_employee_count < 3 THEN 'DEPTO_MENOR_A_3' "
    f"WHEN manager_or_exec_flag = 'SI' THEN 'MANAGER_O_DIRECTIVO' "
    f"WHEN recent_job_history_flag = 'SI' THEN 'HISTORIAL_RECIENTE' "
    f"WHEN years_service < 4 THEN 'ANTIGUEDAD_INSUFICIENTE' END AS reason_code FROM flagged "
    f"WHERE {_EXCLUDED}")

REFERENCE_SQL["adjust_preview_totals"] = (
    f"WITH preview AS ({_read('preview_projection')})\nSELECT CAST(count(*) AS BIGINT) AS n_employees, "
    "CAST(sum(salary) AS DECIMAL(22,2)) AS total_before, "
    "CAST(sum(projected_salary) AS DECIMAL(22,10)) AS total_after, "
    "CAST(sum(projected_salary) - sum(salary) AS DECIMAL(22,10)) AS total_increment FROM preview")


def _money_text(cents: str) -> str:
    return (f"CASE WHEN abs({cents}) < 1000000000000 "
            f"THEN format('{{:,.2f}}', CAST({cents} AS DOUBLE) / 100) END")


REFERENCE_SQL["pay_slips"] = (
    f"WITH components AS ({_COMPONENTS})\nSELECT c.id_empleado, c.nombre, s.nombre_sede, "
    "c.k AS tipo_contrato, CAST(c.years AS INTEGER) AS years_service, "
    f"{_money_text('c.base_c')} AS base_text, {_money_text('c.prem_c')} AS premiums_text, "
    f"{_money_text('c.bonus_c')} AS bonus_text, {_money_text('c.transport_c')} AS transport_text, "
    f"{_money_text('c.site_c')} AS site_bonus_text, {_money_text('c.gross_c')} AS gross_text "
    "FROM components c JOIN sites s ON s.cod_sede = c.cod_sede")

# Status of the policy-3 run: published (and so confirmed) only when it changed
# someone and every employee of a touched department is within the new cap.
REFERENCE_SQL["adjust_status"] = (
    f"WITH changes AS ({_CHANGES}), counts AS (SELECT count(*) FILTER (WHERE changed) AS n, "
    f"count(*) FILTER (WHERE touched AND department_id IS NOT NULL AND {_STATUS} = 'INCUMPLE') "
    f"AS bad, sum(new_sc - sc) FILTER (WHERE changed) AS inc FROM changes), "
    f"verdict AS (SELECT *, n > 0 AND bad = 0 AS ok FROM counts)\n"
    f"SELECT 'T1-V3-RUN1' AS execution_tag, 3 AS variant_id, "
    f"CASE WHEN ok THEN 'CONFIRMADO' ELSE 'REVERTIDO' END AS status, "
    f"CAST(CASE WHEN ok THEN n ELSE 0 END AS BIGINT) AS n_changes, "
    f"CASE WHEN ok THEN {_cents_money('inc', 'DECIMAL(22,2)')} END AS total_increment FROM verdict")

# Policy 1 is policy 3 with a cap of 500 percent of the department mean.  Its
# run is published when it changed someone and every changed salary is within
# the new cap; the published audit is then its change set.
_POLICY_1_CHANGES = (_CHANGES.replace("sc * ns * 100 < tot * 118", "sc * ns * 100 < tot * 500")
                     .replace("2 * 118 * cap.tot2", "2 * 500 * cap.tot2"))
_POLICY_1_AUDIT = (
    f"WITH changes AS ({_POLICY_1_CHANGES}), "
    f"accepted AS (SELECT count(*) FILTER (WHERE changed) > 0 "
    f"AND count(*) FILTER (WHERE changed AND {_STATUS} = 'INCUMPLE') = 0 AS ok FROM changes), "
    f"audit AS (SELECT c.* FROM changes c, accepted WHERE c.changed AND accepted.ok)")
REFERENCE_SQL["adjust_impacted"] = (
    f"{_POLICY_1_AUDIT}\nSELECT a.employee_id, e.first_name, e.last_name, a.department_id, "
    f"d.department_name, a.salary AS salary_before, {_cents_money('a.new_sc')} AS salary_after, "
    f"{_cents_money('a.new_sc - a.sc')} AS increment, "
    f"CASE WHEN a.sc <> 0 THEN {_cents_money('(2 * (a.new_sc - a.sc) * 10000 + a.sc) // (2 * a.sc)', 'DECIMAL(9,2)')} "
    f"END AS pct_increase "
    f"FROM audit a JOIN employees e ON e.employee_id = a.employee_id "
    f"LEFT JOIN departments d ON d.department_id = a.department_id")
# Unweighted mean of the percentage increases: each percentage is taken to 15
# places (rounded half up), their sum divided by the count and rounded to 2.
_PCT_15 = "(2 * (new_sc - sc) * 100000000000000000 + sc) // (2 * sc)"
REFERENCE_SQL["adjust_cost_summary"] = (
    f"{_POLICY_1_AUDIT}, pcts AS (SELECT *, CASE WHEN sc <> 0 THEN {_PCT_15} END AS p15 FROM audit)\n"
    f"SELECT CAST(count(*) AS BIGINT) AS n_changes, {_cents_money('sum(sc)', 'DECIMAL(22,2)')} AS total_before, "
    f"{_cents_money('sum(new_sc)', 'DECIMAL(22,2)')} AS total_after, "
    f"{_cents_money('sum(new_sc - sc)', 'DECIMAL(22,2)')} AS total_increment, "
    f"CASE WHEN count(p15) > 0 THEN {_cents_money('(2 * sum(p15) + count(p15) * 10000000000000) // (2 * count(p15) * 10000000000000)', 'DECIMAL(9,2)')} END "
    f"AS avg_pct_increase, "
    f"CASE WHEN count(*) > 0 THEN TIMESTAMP '2026-06-30 12:00:00' END AS first_executed_at, "
    f"CASE WHEN count(*) > 0 THEN 'PAYROLL_ADMIN' END AS executed_by FROM pcts")

# Each changed salary of the published policy-1 run against its department's
# mean, maximum and 500-percent cap, taken over the salaries as published.
_HU_ALLOWED_500 = "(2 * 500 * s.tot2 + 100 * s.ns2) // (200 * s.ns2)"
REFERENCE_SQL["adjust_cap_report"] = (
    f"{_POLICY_1_AUDIT}, stats AS (SELECT department_id, count(new_sc) AS ns2, sum(new_sc) AS tot2, "
    f"max(new_sc) AS mx FROM changes WHERE department_id IS NOT NULL GROUP BY department_id)\n"
    f"SELECT a.employee_id, e.first_name || ' ' || e.last_name AS employee_name, a.department_id, "
    f"d.department_name, {_cents_money('a.new_sc')} AS salary_after, "
    f"{_cents_money('(2 * s.tot2 + s.ns2) // (2 * s.ns2)')} AS dept_avg, "
    f"{_cents_money('s.mx')} AS dept_max, {_cents_money(_HU_ALLOWED_500)} AS max_allowed, "
    f"{_cents_money('(2 * a.new_sc * s.ns2 * 10000 + s.tot2) // (2 * s.tot2)', 'DECIMAL(9,2)')} "
    f"AS pct_of_avg, "
    f"CASE WHEN a.new_sc <= {_HU_ALLOWED_500} THEN 'CUMPLE TOPE' ELSE 'INCUMPLE TOPE' END AS cap_status, "
    f"CASE WHEN a.new_sc <= s.mx THEN 'NO SUPERA MÁXIMO' "
    f"WHEN a.new_sc <= {_HU_ALLOWED_500} THEN 'SUPERA MÁXIMO PERO DENTRO DE TOPE' "
    f"ELSE 'SUPERA MÁXIMO Y TOPE' END AS max_status "
    f"FROM audit a JOIN employees e ON e.employee_id = a.employee_id "
    f"JOIN departments d ON d.department_id = a.department_id "
    f"JOIN stats s ON s.department_id = a.department_id")

# The employees table as published by the policy-3 run: the candidate salaries
# when the gate accepts, otherwise the input unchanged.
REFERENCE_SQL["adjust_run"] = (
    f"WITH changes AS ({_CHANGES}), verdict AS (SELECT count(*) FILTER (WHERE changed) > 0 "
    f"AND count(*) FILTER (WHERE touched AND department_id IS NOT NULL AND {_STATUS} = 'INCUMPLE') = 0 "
    f"AS ok FROM changes)\n"
    f"SELECT e.employee_id, e.first_name, e.last_name, e.email, e.phone_number, e.hire_date, e.job_id, "
    f"CASE WHEN v.ok AND c.changed THEN {_cents_money('c.new_sc')} ELSE e.salary END AS salary, "
    f"e.commission_pct, e.manager_id, e.department_id "
    f"FROM employees e JOIN changes c ON c.employee_id = e.employee_id CROSS JOIN verdict v")

# Audit rows of the policy-3 candidate update: ids dense from 1 in employee order.
_RULE = ("CASE WHEN gap_h >= 1200 THEN 'AJUSTE_ALTO' WHEN gap_h >= 600 THEN 'AJUSTE_MEDIO' "
         "ELSE 'AJUSTE_BAJO' END")
REFERENCE_SQL["adjust_audit"] = (
    f"WITH changes AS ({_CHANGES})\n"
    f"SELECT CAST(row_number() OVER (ORDER BY employee_id) AS BIGINT) AS audit_id, "
    f"'T1-V3-RUN1' AS execution_tag, 3 AS variant_id, employee_id, department_id, "
    f"salary AS salary_before, {_cents_money('new_sc')} AS salary_after, "
    f"{_cents_money('gap_h', 'DECIMAL(9,2)')} AS pct_gap_to_avg_before, {_RULE} AS rule_applied, "
    f"'PAYROLL_ADMIN' AS executed_by, TIMESTAMP '2026-06-30 12:00:00' AS executed_at, "
    f"'Variante 3: ' || {_RULE} AS notes FROM changes WHERE changed")


# Settlement of active employees: the first error of each row is a NULL salary,
# else any amount that does not fit decimal(12,2); rows without one are settled.
_FITS = "coalesce(abs({0}) < 1000000000000, true)"
_CHECKED = ["base_c", "prem_c", "bonus_c", "transport_c", "site_c", "gross_c", "health_c",
            "pension_c", "sol_c", "garnish_c", "loans_c", "vol_c", "total_c", "garnish_net_c",
            "loans_net_c", "total_net_c", "gross_c - total_net_c"]


def settlement_sql(period: str | None = "2026-Q1-MAY", extra_filter: str = "") -> str:
    """Active employees' components and first error for one period, or every time-clock period."""
    periods = (f"SELECT '{period}' AS id_quincena" if period
               else "SELECT DISTINCT id_quincena FROM work_hours")
    components = PAYROLL_COMPONENTS_SQL.replace("SELECT '2026-Q1-MAY' AS id_quincena", periods)
    checks = " AND ".join(_FITS.format(x) for x in _CHECKED)
    return (f"WITH components AS ({components})\n"
            f"SELECT c.*, CASE WHEN c.sc IS NULL THEN 'SALARIO_NULO' "
            f"WHEN NOT ({checks}) THEN 'DESBORDE' END AS error "
            f"FROM components c JOIN pay_employees p ON p.id_empleado = c.id_empleado "
            f"WHERE p.estado = 'ACTIVO'{extra_filter}")


_EVERY_PERIOD = settlement_sql(None)
REFERENCE_SQL["pay_settle_backfill"] = (
    f"WITH run AS ({_EVERY_PERIOD})\nSELECT id_empleado, id_quincena, "
    f"{_cents_money('gross_c')} AS bruto, {_cents_money('total_net_c')} AS total_deducciones, "
    f"{_cents_money('gross_c - total_net_c')} AS neto FROM run WHERE error IS NULL")
REFERENCE_SQL["pay_period_costs"] = (
    f"WITH run AS ({_EVERY_PERIOD})\nSELECT id_quincena, "
    f"CAST(count(*) FILTER (WHERE error IS NULL) AS BIGINT) AS n_settled, "
    f"CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS n_rejected, "
    f"{_cents_money('sum(gross_c) FILTER (WHERE error IS NULL)', 'DECIMAL(22,2)')} AS total_gross, "
    f"{_cents_money('sum(total_net_c) FILTER (WHERE error IS NULL)', 'DECIMAL(22,2)')} AS total_deductions, "
    f"{_cents_money('sum(gross_c - total_net_c) FILTER (WHERE error IS NULL)', 'DECIMAL(22,2)')} AS total_net "
    f"FROM run GROUP BY id_quincena")

# Audit rows of the published policy-1 run in id order (ids dense in employee
# order), money and time as text.
REFERENCE_SQL["adjust_audit_report"] = (
    f"{_POLICY_1_AUDIT}, numbered AS (SELECT *, row_number() OVER (ORDER BY employee_id) AS aid "
    f"FROM audit)\nSELECT CAST(aid AS BIGINT) AS position, CAST(aid AS BIGINT) AS audit_id, "
    f"employee_id, {_RULE} AS rule_applied, {_money_text('sc')} AS salary_before_text, "
    f"{_money_text('new_sc')} AS salary_after_text, 'PAYROLL_ADMIN' AS executed_by, "
    f"'2026-06-30 12:00:00' AS executed_at_text FROM numbered")
