-- Level, top manager and totals below each employee; chains that lead into a cycle have none.
WITH RECURSIVE
e AS (SELECT employee_id, CAST(coalesce(salary, 0) AS DECIMAL(22,2)) AS salary,
             CASE WHEN manager_id IN (SELECT employee_id FROM employees) THEN manager_id END AS boss FROM employees),
chart AS (SELECT employee_id, 0 AS level, employee_id AS top_id FROM e WHERE boss IS NULL
          UNION ALL
          SELECT e.employee_id, c.level + 1, c.top_id FROM e JOIN chart c ON e.boss = c.employee_id),
pairs AS (SELECT e.employee_id, e.boss, e.salary FROM e JOIN chart USING (employee_id) WHERE e.boss IS NOT NULL
          UNION ALL
          SELECT p.employee_id, e.boss, p.salary FROM pairs p JOIN e ON p.boss = e.employee_id WHERE e.boss IS NOT NULL),
below AS (SELECT boss, count(*) AS n, sum(salary) AS total FROM pairs GROUP BY boss),
direct AS (SELECT boss, count(*) AS n FROM e WHERE boss IS NOT NULL GROUP BY boss)
SELECT e.employee_id, CAST(c.level AS INTEGER) AS level, c.top_id, coalesce(d.n, 0) AS n_direct,
       CASE WHEN c.level IS NOT NULL THEN coalesce(b.n, 0) END AS n_below,
       CASE WHEN c.level IS NOT NULL THEN CAST(coalesce(b.total, 0) AS DECIMAL(22,2)) END AS salary_below,
       c.level IS NULL AS in_cycle
FROM e LEFT JOIN chart c USING (employee_id) LEFT JOIN below b ON b.boss = e.employee_id
LEFT JOIN direct d ON d.boss = e.employee_id
