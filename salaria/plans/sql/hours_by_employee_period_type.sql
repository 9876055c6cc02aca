-- Time-clock totals per employee, period and hour type, keys as stored:
-- summed hours (NULL hours skipped), every row counted, latest recording time.
SELECT id_empleado, id_quincena, tipo_hora,
       CAST(sum(cantidad_horas) AS DECIMAL(17,2)) AS total_hours,
       CAST(count(*) AS BIGINT) AS n_rows,
       max(registrado_en) AS last_recorded_at
FROM work_hours
GROUP BY id_empleado, id_quincena, tipo_hora
