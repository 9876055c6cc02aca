-- The ten best-paid employees, ties by employee id.
SELECT CAST(row_number() OVER (ORDER BY salary DESC, employee_id) AS INTEGER) AS position,
       employee_id, salary, department_id
FROM employees WHERE salary IS NOT NULL
ORDER BY salary DESC, employee_id LIMIT 10
