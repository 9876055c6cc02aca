-- Every employee's department on every month end since hire, counted by department.
WITH months AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM generate_series((SELECT date_trunc('month', min(hire_date)) FROM employees), DATE '2026-06-01', INTERVAL 1 MONTH) t(m)),
placed AS (
    SELECT e.employee_id, m.month_end, e.hire_date, j.employee_id IS NOT NULL AS found,
           j.department_id AS job_department, e.department_id AS own_department,
           row_number() OVER (PARTITION BY e.employee_id, m.month_end
                              ORDER BY j.start_date DESC NULLS LAST, j.department_id ASC NULLS LAST) AS place
    FROM employees e JOIN months m ON m.month_end >= e.hire_date
    LEFT JOIN job_history j ON j.employee_id = e.employee_id AND j.start_date <= m.month_end
                           AND (j.end_date IS NULL OR j.end_date >= m.month_end)),
located AS (
    SELECT employee_id, month_end, CASE WHEN found THEN job_department ELSE own_department END AS department_id,
           date_trunc('month', hire_date) = date_trunc('month', month_end) AS is_new
    FROM placed WHERE place = 1),
moves AS (
    SELECT *, lag(department_id) OVER w AS before,
           NOT is_new AND department_id IS DISTINCT FROM lag(department_id) OVER w AS moved
    FROM located WINDOW w AS (PARTITION BY employee_id ORDER BY month_end)),
changes AS (
    SELECT month_end, department_id, 1 AS headcount, CAST(is_new AS INTEGER) AS hired,
           CAST(moved AS INTEGER) AS moved_in, 0 AS moved_out FROM moves
    UNION ALL SELECT month_end, before, 0, 0, 0, 1 FROM moves WHERE moved)
SELECT month_end, department_id, CAST(sum(headcount) AS BIGINT) AS headcount, CAST(sum(hired) AS BIGINT) AS hired,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out
FROM changes GROUP BY month_end, department_id
