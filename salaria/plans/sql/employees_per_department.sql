-- Employee count per department with OK or SIN_EMPLEADOS.
SELECT d.department_id, CAST(count(e.employee_id) AS BIGINT) AS n_employees,
       CASE WHEN count(e.employee_id) > 0 THEN 'OK' ELSE 'SIN_EMPLEADOS' END AS status
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id
