-- Per employee: tenure, department mean/max/size, gap to the rounded mean,
-- recent-history flag and dense salary rank (policy 3 at 2026-06-30).
-- Money is handled in integer cents; q = (2*|x| + d) // (2*d) is half-up division.
WITH st AS (
    SELECT department_id, count(*) AS n, count(salary) AS ns,
           sum(CAST(salary * 100 AS HUGEINT)) AS cents, max(salary) AS mx
    FROM employees GROUP BY department_id),
recent AS (
    SELECT DISTINCT employee_id FROM job_history WHERE end_date >= DATE '2024-06-30'),
base AS (
    SELECT e.*, d.department_name, st.n, st.mx,
           CASE WHEN st.ns > 0 THEN (2 * st.cents + st.ns) // (2 * st.ns) END AS avg_cents,
           CAST(e.salary * 100 AS HUGEINT) AS sal_cents,
           r.employee_id IS NOT NULL AS has_recent,
           12 * (year(DATE '2026-06-30') - year(e.hire_date)) + month(DATE '2026-06-30') - month(e.hire_date) AS m_whole,
           CASE WHEN day(e.hire_date) = 30 OR (e.hire_date = last_day(e.hire_date)) THEN 0
                ELSE 30 - day(e.hire_date) END AS m_days
    FROM employees e
    LEFT JOIN departments d ON e.department_id = d.department_id
    LEFT JOIN st ON e.department_id IS NOT DISTINCT FROM st.department_id
    LEFT JOIN recent r ON e.employee_id = r.employee_id)
SELECT employee_id, first_name, last_name, job_id, manager_id, department_id, department_name,
       salary, hire_date,
       CAST(trunc((m_whole * 31 + m_days) / 372.0) AS INTEGER) AS years_service,
       CAST(CAST(avg_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS dept_avg_salary,
       CAST(mx AS DECIMAL(12,2)) AS dept_max_salary,
       CAST(n AS BIGINT) AS dept_employee_count,
       CAST(CASE WHEN avg_cents > sal_cents AND sal_cents > 0
                 THEN CAST((2 * 10000 * (avg_cents - sal_cents) + sal_cents) // (2 * sal_cents) AS DECIMAL(18,0)) * 0.01
                 ELSE 0 END AS DECIMAL(12,2)) AS pct_gap_to_avg,
       CASE WHEN has_recent THEN 'SI' ELSE 'NO' END AS recent_job_history_flag,
       CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST) AS INTEGER)
           AS salary_rank_in_department
FROM base
