WITH months AS (
    SELECT *, {{risk_index}} AS risk_index
    FROM (SELECT id_nombre_identidad, id_fecha // 100 AS month_key, day, {{fact_totals}}
          FROM ({{dated_fact}})
          WHERE id_descripcion IN (60, 19, 20, 22) AND id_nombre_identidad IS NOT NULL
            AND day IS NOT NULL
          GROUP BY ALL)
    QUALIFY day = max(day) OVER (PARTITION BY id_nombre_identidad, month_key)
)
SELECT m.id_nombre_identidad, m.month_key, m.portfolio, m.impairment, m.risk_index,
       max(e.risk_index) FILTER (date_diff('month', e.day, m.day) = 1) AS index_month_ago,
       max(e.risk_index) FILTER (date_diff('month', e.day, m.day) = 12) AS index_year_ago,
       (sum(e.impairment) FILTER (date_diff('month', e.day, m.day) < 12))::DOUBLE
           / nullif(sum(e.portfolio) FILTER (date_diff('month', e.day, m.day) < 12), 0)::DOUBLE
           AS index_trailing
FROM months m
JOIN months e ON e.id_nombre_identidad = m.id_nombre_identidad
             AND date_diff('month', e.day, m.day) BETWEEN 0 AND 12
GROUP BY ALL
