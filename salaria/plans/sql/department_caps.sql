-- Mean, maximum and 118% allowed maximum of every staffed department, in integer cents.
WITH st AS (
    SELECT department_id, count(*) AS n, count(salary) AS ns,
           sum(CAST(salary * 100 AS HUGEINT)) AS cents, max(salary) AS mx
    FROM employees WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT d.department_id, d.department_name, CAST(st.n AS BIGINT) AS n_employees,
       CAST(CAST((2 * st.cents + st.ns) // (2 * st.ns) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_salary,
       CAST(st.mx AS DECIMAL(12,2)) AS max_salary,
       CAST(CAST((2 * st.cents * 118 + 100 * st.ns) // (200 * st.ns) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS allowed_max
FROM departments d JOIN st ON d.department_id = st.department_id
