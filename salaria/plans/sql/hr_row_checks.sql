-- Validation verdict of every HR row: missing required value (empty text counts as missing),
-- decimal precision, end before start, repeated key (all copies).
WITH ek AS (SELECT employee_id, count(*) AS n FROM employees GROUP BY employee_id),
dk AS (SELECT department_id, count(*) AS n FROM departments GROUP BY department_id),
checks AS (
    SELECT 'employees' AS source_table, CAST(e.employee_id AS VARCHAR) AS row_key,
           CASE WHEN e.employee_id IS NULL OR e.first_name IS NULL OR e.first_name = ''
                     OR e.last_name IS NULL OR e.last_name = '' OR e.email IS NULL OR e.email = ''
                     OR e.hire_date IS NULL OR e.job_id IS NULL OR e.job_id = '' OR e.salary IS NULL
                THEN 'NULL_REQUIRED'
                WHEN abs(e.salary) >= 10000000000 OR abs(e.commission_pct) >= 1000 THEN 'PRECISION'
                WHEN ek.n > 1 THEN 'DUPLICATE_KEY' END AS reason
    FROM employees e JOIN ek ON e.employee_id IS NOT DISTINCT FROM ek.employee_id
    UNION ALL
    SELECT 'departments', CAST(d.department_id AS VARCHAR),
           CASE WHEN d.department_id IS NULL OR d.department_name IS NULL OR d.department_name = ''
                THEN 'NULL_REQUIRED' WHEN dk.n > 1 THEN 'DUPLICATE_KEY' END
    FROM departments d JOIN dk ON d.department_id IS NOT DISTINCT FROM dk.department_id
    UNION ALL
    SELECT 'job_history', CAST(employee_id AS VARCHAR),
           CASE WHEN employee_id IS NULL OR start_date IS NULL OR end_date IS NULL
                     OR job_id IS NULL OR job_id = '' THEN 'NULL_REQUIRED'
                WHEN end_date < start_date THEN 'BAD_DATES' END
    FROM job_history)
SELECT source_table, row_key, reason IS NULL AS is_valid, reason FROM checks
