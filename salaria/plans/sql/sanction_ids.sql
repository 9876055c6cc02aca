-- Dense sanction ids in employee, date (NULLs last) and reason (NULLs last) order.
SELECT CAST(row_number() OVER (ORDER BY id_empleado, fecha_sancion NULLS LAST, motivo NULLS LAST) AS BIGINT)
           AS sanction_id, id_empleado, fecha_sancion, motivo
FROM sanctions
