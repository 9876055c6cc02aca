-- Policy-3 dry run at 2026-06-30: employees passing the preview filter, the mean of passing
-- employees per department, signed gap to that mean, tier, and the projected salary clamped at
-- 118% of the mean.  Values with ten decimals are computed in units of 1e-10 with half-up
-- division written as sign(x) * ((2*abs(x) + d) // (2*d)).
WITH passing AS (
    SELECT e.employee_id, e.department_id, e.salary, CAST(e.salary * 100 AS HUGEINT) AS sc
    FROM employees e
    WHERE e.department_id IS NOT NULL AND e.department_id <> 100 AND e.salary IS NOT NULL
      AND e.hire_date IS NOT NULL AND e.hire_date <= DATE '2022-06-30'
      AND NOT EXISTS (SELECT 1 FROM job_history j
                      WHERE j.employee_id = e.employee_id AND j.start_date >= DATE '2024-06-30')),
st AS (
    SELECT department_id, CAST(count(*) AS HUGEINT) AS n, sum(sc) AS tot FROM passing GROUP BY department_id),
t AS (
    SELECT p.*, st.n, st.tot,
           CASE WHEN (st.tot - st.n * p.sc) * 100 >= 12 * st.tot THEN 7
                WHEN (st.tot - st.n * p.sc) * 100 >= 6 * st.tot THEN 4 ELSE 2 END AS pct
    FROM passing p JOIN st ON st.department_id = p.department_id),
v AS (
    SELECT *,
           (2 * tot * 100000000 + n) // (2 * n) AS avg_e10,
           sign(tot - n * sc) * ((2 * abs((tot - n * sc) * CAST(1000000000000 AS HUGEINT)) + tot) // (2 * tot)) AS gap_e10,
           least(sc * (100 + pct) * 1000000, (2 * tot * 118 * 1000000 + n) // (2 * n)) AS proj_e10
    FROM t)
SELECT employee_id, department_id, salary,
       CAST(CAST(avg_e10 AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) AS DECIMAL(22,10)) AS dept_avg,
       CAST(CAST(gap_e10 AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) AS DECIMAL(22,10)) AS gap_pct,
       CAST(pct AS VARCHAR) || '%' AS pct_text,
       CAST(CAST(proj_e10 AS DECIMAL(38,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) AS DECIMAL(22,10)) AS projected_salary,
       'V3-Gap-' || CASE pct WHEN 7 THEN 'High' WHEN 4 THEN 'Mid' ELSE 'Low' END AS label
FROM v
