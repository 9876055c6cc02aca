-- Validation verdict of every payroll row: missing required value, code outside its list,
-- hours outside 0..24, repeated key (all copies).
WITH pk AS (SELECT id_empleado, count(*) AS n FROM pay_employees GROUP BY id_empleado),
sk AS (SELECT cod_sede, count(*) AS n FROM sites GROUP BY cod_sede),
ck AS (SELECT cod_parametro, count(*) AS n FROM pay_parameters GROUP BY cod_parametro),
checks AS (
    SELECT 'pay_employees' AS source_table, CAST(p.id_empleado AS VARCHAR) AS row_key,
           CASE WHEN p.id_empleado IS NULL OR p.nombre IS NULL OR p.tipo_contrato IS NULL
                     OR p.cod_sede IS NULL OR p.fecha_ingreso IS NULL OR p.salario_base IS NULL
                     OR p.estado IS NULL THEN 'NULL_REQUIRED'
                WHEN p.tipo_contrato NOT IN ('PLANTA', 'TEMPORAL', 'SERVICIOS')
                     OR p.cod_sede NOT IN (SELECT cod_sede FROM sites WHERE cod_sede IS NOT NULL)
                THEN 'BAD_CODE'
                WHEN pk.n > 1 THEN 'DUPLICATE_KEY' END AS reason
    FROM pay_employees p JOIN pk ON p.id_empleado IS NOT DISTINCT FROM pk.id_empleado
    UNION ALL
    SELECT 'sites', s.cod_sede, CASE WHEN sk.n > 1 THEN 'DUPLICATE_KEY' END
    FROM sites s JOIN sk ON s.cod_sede IS NOT DISTINCT FROM sk.cod_sede
    UNION ALL
    SELECT 'pay_parameters', c.cod_parametro, CASE WHEN ck.n > 1 THEN 'DUPLICATE_KEY' END
    FROM pay_parameters c JOIN ck ON c.cod_parametro IS NOT DISTINCT FROM ck.cod_parametro
    UNION ALL
    SELECT 'work_hours', CAST(id_empleado AS VARCHAR),
           CASE WHEN id_empleado IS NULL OR id_quincena IS NULL OR tipo_hora IS NULL
                     OR cantidad_horas IS NULL OR registrado_en IS NULL THEN 'NULL_REQUIRED'
                WHEN tipo_hora NOT IN ('NORMAL', 'NOCTURNA', 'DOMINICAL', 'NOCTURNA_DOM') THEN 'BAD_CODE'
                WHEN cantidad_horas < 0 OR cantidad_horas > 24 THEN 'BAD_RANGE' END
    FROM work_hours
    UNION ALL
    SELECT 'sanctions', CAST(id_empleado AS VARCHAR),
           CASE WHEN fecha_sancion IS NULL THEN 'NULL_REQUIRED' END FROM sanctions
    UNION ALL
    SELECT 'garnishments', CAST(id_empleado AS VARCHAR),
           CASE WHEN porcentaje IS NULL OR estado IS NULL THEN 'NULL_REQUIRED' END FROM garnishments
    UNION ALL
    SELECT 'loans', CAST(id_empleado AS VARCHAR),
           CASE WHEN cuota_mensual IS NULL OR estado IS NULL THEN 'NULL_REQUIRED' END FROM loans)
SELECT source_table, row_key, reason IS NULL AS is_valid, reason FROM checks
