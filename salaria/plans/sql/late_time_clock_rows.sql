-- Per period: rows, rows recorded after the period closed (day 15, or month end for the
-- second half), their hours and the longest delay in days.
WITH b AS (
    SELECT id_quincena, cantidad_horas, CAST(registrado_en AS DATE) AS rec,
           TRY_CAST(substr(id_quincena, 1, 4) AS INTEGER) AS y,
           list_position(['ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV', 'DIC'],
                         substr(id_quincena, 9, 3)) AS m,
           substr(id_quincena, 7, 1) AS half
    FROM work_hours),
e AS (
    SELECT *, CASE WHEN y IS NULL OR m IS NULL THEN NULL
                   WHEN half = '1' THEN make_date(y, m, 15)
                   WHEN half = '2' THEN last_day(make_date(y, m, 1)) END AS period_end
    FROM b)
SELECT id_quincena, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE rec > period_end) AS BIGINT) AS n_late,
       CAST(coalesce(sum(cantidad_horas) FILTER (WHERE rec > period_end), 0) AS DECIMAL(17,2)) AS late_hours,
       CAST(max(date_diff('day', period_end, rec)) FILTER (WHERE rec > period_end) AS INTEGER) AS max_delay_days
FROM e GROUP BY id_quincena
