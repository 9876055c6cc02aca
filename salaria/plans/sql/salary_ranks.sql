-- Rank, dense rank and row number of salary (descending, NULLs first) per department.
SELECT employee_id, department_id, salary,
       CAST(rank() OVER w AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER w AS INTEGER) AS salary_dense_rank,
       CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER)
           AS salary_row_number
FROM employees
WINDOW w AS (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST)
