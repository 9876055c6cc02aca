-- Half-month pay components of every employee for each period in `periods`
-- (2026-Q1-MAY unless replaced) at 2026-06-30, in integer cents.  hu(x, d) below is written out as
-- sign(x) * ((2*abs(x) + d) // (2*d)): division by d > 0 rounded half away from zero.
WITH prm AS (
    SELECT
        max(CASE WHEN cod_parametro = 'SMLMV' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS smlmv,
        max(CASE WHEN cod_parametro = 'AUX_TRANSPORTE' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS aux,
        max(CASE WHEN cod_parametro = 'PCT_SALUD' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS salud,
        max(CASE WHEN cod_parametro = 'PCT_PENSION' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS pension,
        max(CASE WHEN cod_parametro = 'PCT_FONDO_SOLIDARIDAD' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS fs,
        max(CASE WHEN cod_parametro = 'UMBRAL_FONDO_SMLMV' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS umbral,
        max(CASE WHEN cod_parametro = 'RECARGO_NOCTURNO' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS rn,
        max(CASE WHEN cod_parametro = 'RECARGO_DOMINICAL' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS rd,
        max(CASE WHEN cod_parametro = 'RECARGO_NOCT_DOM' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS rnd,
        max(CASE WHEN cod_parametro = 'RET_SERVICIOS' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS ret,
        max(CASE WHEN cod_parametro = 'BONO_CLIMA_SMA' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS clima,
        max(CASE WHEN cod_parametro = 'APORTE_VOL_BOG' THEN CAST(valor_numerico * 100 AS HUGEINT) END) AS vol
    FROM pay_parameters),
periods AS (SELECT '2026-Q1-MAY' AS id_quincena),
hrs AS (
    SELECT id_empleado, id_quincena,
           sum(CASE WHEN tipo_hora = 'NORMAL' THEN cantidad_horas END) AS n_h,
           sum(CASE WHEN tipo_hora = 'NOCTURNA' THEN cantidad_horas END) AS night_h,
           sum(CASE WHEN tipo_hora = 'DOMINICAL' THEN cantidad_horas END) AS sun_h,
           sum(CASE WHEN tipo_hora = 'NOCTURNA_DOM' THEN cantidad_horas END) AS sn_h
    FROM work_hours WHERE id_quincena IN (SELECT id_quincena FROM periods)
    GROUP BY id_empleado, id_quincena),
san AS (
    SELECT id_empleado, count(*) AS recent FROM sanctions
    WHERE fecha_sancion >= DATE '2025-12-31' GROUP BY id_empleado),
gar AS (
    SELECT id_empleado, sum(CAST(porcentaje * 100 AS HUGEINT)) AS pct FROM garnishments
    WHERE estado = 'ACTIVO' GROUP BY id_empleado),
lib AS (
    SELECT id_empleado, sum(CAST(cuota_mensual * 100 AS HUGEINT)) AS cuota FROM loans
    WHERE estado = 'ACTIVA' GROUP BY id_empleado),
e AS (
    SELECT p.id_empleado, q.id_quincena, p.nombre, p.tipo_contrato AS k, p.cod_sede, p.acepta_aporte_vol,
           CAST(p.salario_base * 100 AS HUGEINT) AS sc,
           coalesce(h.n_h, 0) AS n_hours, coalesce(h.night_h, 0) AS night_hours,
           coalesce(h.sun_h, 0) AS sunday_hours, coalesce(h.sn_h, 0) AS sunday_night_hours,
           CAST(coalesce(h.n_h, 0) * 100 AS HUGEINT) AS nh,
           CAST(coalesce(h.night_h, 0) * 100 AS HUGEINT) AS night,
           CAST(coalesce(h.sun_h, 0) * 100 AS HUGEINT) AS sun,
           CAST(coalesce(h.sn_h, 0) * 100 AS HUGEINT) AS sn,
           CASE WHEN p.fecha_ingreso IS NULL OR p.salario_base IS NULL THEN 0
                ELSE CAST(trunc((31 * (12 * (2026 - year(p.fecha_ingreso)) + 6 - month(p.fecha_ingreso))
                                 + CASE WHEN day(p.fecha_ingreso) = 30 OR p.fecha_ingreso = last_day(p.fecha_ingreso)
                                        THEN 0 ELSE 30 - day(p.fecha_ingreso) END) / 372.0) AS INTEGER)
           END AS years,
           coalesce(s.recent, 0) AS recent, coalesce(g.pct, 0) AS gpct, coalesce(l.cuota, 0) AS cuota,
           prm.*
    FROM pay_employees p
    CROSS JOIN periods q
    LEFT JOIN hrs h ON h.id_empleado = p.id_empleado AND h.id_quincena = q.id_quincena
    LEFT JOIN san s ON s.id_empleado = p.id_empleado
    LEFT JOIN gar g ON g.id_empleado = p.id_empleado
    LEFT JOIN lib l ON l.id_empleado = p.id_empleado
    CROSS JOIN prm),
earn AS (
    SELECT *,
        CASE WHEN k = 'PLANTA' THEN sign(sc) * ((2 * abs(sc) + 2) // 4)
             WHEN k = 'TEMPORAL' THEN sign(sc * nh) * ((2 * abs(sc * nh) + 100) // 200)
             WHEN k = 'SERVICIOS' THEN sign(sc * (10000 - ret)) * ((2 * abs(sc * (10000 - ret)) + 20000) // 40000)
             ELSE 0 END AS base_c,
        CASE WHEN k = 'SERVICIOS' THEN 0
             WHEN k = 'PLANTA' THEN sign((night * rn + sun * rd + sn * rnd) * sc)
                  * ((2 * abs((night * rn + sun * rd + sn * rnd) * sc) + 240000000) // 480000000)
             ELSE sign((night * rn + sun * rd + sn * rnd) * sc)
                  * ((2 * abs((night * rn + sun * rd + sn * rnd) * sc) + 1000000) // 2000000) END AS prem_c,
        CASE WHEN years BETWEEN 3 AND 5 THEN 3 WHEN years BETWEEN 6 AND 10 THEN 6
             WHEN years > 10 THEN 10 ELSE 0 END AS bpct,
        CASE WHEN k = 'PLANTA' THEN sc ELSE sign(sc * nh * 2) * ((2 * abs(sc * nh * 2) + 100) // 200) END AS monthly_c,
        CASE WHEN k IN ('PLANTA', 'TEMPORAL') AND cod_sede = 'SMA' THEN clima ELSE 0 END AS site_c
    FROM e),
earn2 AS (
    SELECT *,
        CASE WHEN k = 'SERVICIOS' OR recent > 2 OR sc IS NULL THEN 0
             WHEN k = 'PLANTA' THEN sign(sc * bpct) * ((2 * abs(sc * bpct) + 200) // 400)
             WHEN k = 'TEMPORAL' THEN sign(sc * nh * bpct) * ((2 * abs(sc * nh * bpct) + 10000) // 20000)
             ELSE 0 END AS bonus_c,
        CASE WHEN k = 'SERVICIOS' OR sc IS NULL THEN 0
             WHEN (k = 'PLANTA' AND sc <= 2 * smlmv) OR (k IS DISTINCT FROM 'PLANTA' AND sc * nh * 2 <= 200 * smlmv)
             THEN (2 * aux + 2) // 4 ELSE 0 END AS transport_c
    FROM earn),
gross AS (
    SELECT *, base_c + prem_c + bonus_c + transport_c + site_c AS gross_c FROM earn2),
ded AS (
    SELECT *,
        sign(gross_c * salud) * ((2 * abs(gross_c * salud) + 10000) // 20000) AS health_c,
        sign(gross_c * pension) * ((2 * abs(gross_c * pension) + 10000) // 20000) AS pension_c,
        CASE WHEN 2 * gross_c * 100 > umbral * smlmv
             THEN sign(gross_c * fs) * ((2 * abs(gross_c * fs) + 10000) // 20000) ELSE 0 END AS sol_c,
        CASE WHEN gross_c IS NOT NULL THEN (2 * cuota + 2) // 4 END AS loans_c,
        CASE WHEN gross_c IS NOT NULL THEN
             CASE WHEN k IN ('PLANTA', 'TEMPORAL') AND cod_sede = 'BOG' AND acepta_aporte_vol = 'S'
                  THEN vol ELSE 0 END END AS vol_c
    FROM gross),
ded2 AS (
    SELECT *,
        sign((gross_c - health_c - pension_c - sol_c) * gpct)
            * ((2 * abs((gross_c - health_c - pension_c - sol_c) * gpct) + 10000) // 20000) AS garnish_c
    FROM ded),
net AS (
    SELECT *,
        health_c + pension_c + sol_c + garnish_c + loans_c + vol_c AS total_c,
        gross_c - (health_c + pension_c + sol_c + garnish_c + loans_c + vol_c) < 0 AS drop_g,
        gross_c - (health_c + pension_c + sol_c + garnish_c + loans_c + vol_c) < 0
            AND gross_c - (health_c + pension_c + sol_c + loans_c + vol_c) < 0 AS drop_l
    FROM ded2)
SELECT *,
    CASE WHEN drop_g THEN 0 ELSE garnish_c END AS garnish_net_c,
    CASE WHEN drop_l THEN 0 ELSE loans_c END AS loans_net_c,
    health_c + pension_c + sol_c + vol_c + CASE WHEN drop_g THEN 0 ELSE garnish_c END
        + CASE WHEN drop_l THEN 0 ELSE loans_c END AS total_net_c
FROM net
