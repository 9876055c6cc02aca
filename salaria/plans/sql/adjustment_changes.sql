-- Apply-stage decision of policy 3 at 2026-06-30 for every employee, with the
-- candidate salary and the whole-department cap after the update, in integer cents.
-- Division rounded half away from zero is written (2*abs(x) + d) // (2*d) for x, d > 0.
WITH st AS (
    SELECT department_id, count(*) AS n, count(salary) AS ns,
           sum(CAST(salary * 100 AS HUGEINT)) AS tot
    FROM employees GROUP BY department_id),
recent AS (
    SELECT DISTINCT employee_id FROM job_history WHERE start_date >= DATE '2024-06-30'),
b AS (
    SELECT e.employee_id, e.department_id, e.salary, e.job_id, e.manager_id, e.hire_date,
           CAST(e.salary * 100 AS HUGEINT) AS sc, st.n, st.ns, st.tot,
           r.employee_id IS NOT NULL AS has_recent,
           31 * (12 * (2026 - year(e.hire_date)) + 6 - month(e.hire_date))
             + CASE WHEN day(e.hire_date) = 30 OR e.hire_date = last_day(e.hire_date) THEN 0
                    ELSE 30 - day(e.hire_date) END AS tenure31
    FROM employees e
    LEFT JOIN st ON e.department_id IS NOT DISTINCT FROM st.department_id
    LEFT JOIN recent r ON r.employee_id = e.employee_id),
d AS (
    SELECT *,
        coalesce(department_id IS NOT NULL AND department_id <> 100 AND n >= 3
                 AND sc IS NOT NULL AND sc * ns < tot AND sc * ns * 100 < tot * 118
                 AND hire_date IS NOT NULL AND tenure31 >= 31 * 48
                 AND job_id NOT IN ('AD_PRES', 'AD_VP', 'AD_ASST')
                 AND NOT (job_id LIKE 'AD%' AND manager_id IS NULL)
                 AND NOT has_recent, false) AS changed,
        CASE WHEN tot > 0 AND sc IS NOT NULL
             THEN sign(tot - ns * sc) * ((2 * abs(10000 * (tot - ns * sc)) + tot) // (2 * tot)) END AS gap_h
    FROM b),
c AS (
    SELECT *,
        CASE WHEN gap_h >= 1200 THEN 7 WHEN gap_h >= 600 THEN 4 ELSE 2 END AS pct,
        CASE WHEN changed THEN
            ((2 * sc * (100 + CASE WHEN gap_h >= 1200 THEN 7 WHEN gap_h >= 600 THEN 4 ELSE 2 END) + 100) // 200)
            ELSE sc END AS new_sc
    FROM d),
cap AS (
    SELECT department_id, count(new_sc) AS ns2, sum(new_sc) AS tot2 FROM c
    WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT c.*, (2 * 118 * cap.tot2 + 100 * cap.ns2) // (200 * cap.ns2) AS allowed_c,
       max(CASE WHEN changed THEN 1 ELSE 0 END) OVER (PARTITION BY c.department_id) = 1 AS touched
FROM c LEFT JOIN cap ON c.department_id = cap.department_id
