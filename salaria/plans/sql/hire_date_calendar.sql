-- Calendar arithmetic on each hire date; a month end stays a month end when shifting months.
WITH b AS (
    SELECT employee_id, hire_date,
           12 * (2026 - year(hire_date)) + 6 - month(hire_date) AS m_whole,
           CASE WHEN day(hire_date) = 30 OR hire_date = last_day(hire_date) THEN 0
                ELSE 30 - day(hire_date) END AS m_days,
           CAST(last_day(hire_date) - INTERVAL 7 DAY AS DATE) AS wk_before_end
    FROM employees),
c AS (
    SELECT *, CAST(wk_before_end + INTERVAL ((5 - dayofweek(wk_before_end) + 7) % 7) DAY AS DATE) AS lf0
    FROM b)
SELECT employee_id, hire_date,
       CAST(trunc((m_whole * 31 + m_days) / 372.0) AS INTEGER) AS years,
       CASE WHEN hire_date = last_day(hire_date)
            THEN last_day(CAST(hire_date - INTERVAL 6 MONTH AS DATE))
            ELSE CAST(hire_date - INTERVAL 6 MONTH AS DATE) END AS minus_six_months,
       last_day(hire_date) AS month_end,
       CAST(hire_date + INTERVAL ((5 - dayofweek(hire_date) + 6) % 7 + 1) DAY AS DATE) AS next_friday,
       CASE WHEN (CASE WHEN lf0 = wk_before_end THEN CAST(lf0 + INTERVAL 7 DAY AS DATE) ELSE lf0 END)
                 = last_day(hire_date)
            THEN last_day(CAST(last_day(hire_date) + INTERVAL 2 MONTH AS DATE))
            ELSE CAST((CASE WHEN lf0 = wk_before_end THEN CAST(lf0 + INTERVAL 7 DAY AS DATE) ELSE lf0 END)
                      + INTERVAL 2 MONTH AS DATE) END AS last_friday_plus_two,
       CAST(hire_date - INTERVAL 30 DAY AS DATE) AS minus_30_days
FROM c
