WITH dated AS ({{dated_fact}}), months AS (
    SELECT id_nombre_identidad, id_descripcion, id_fecha // 100 AS month_key, day,
           sum(valor) AS month_amount
    FROM dated
    WHERE id_descripcion IN (41, 20, 22) AND id_nombre_identidad IS NOT NULL AND valor IS NOT NULL
      AND day IN (SELECT max(day) FROM dated GROUP BY last_day(day))
    GROUP BY ALL
)
SELECT id_nombre_identidad, id_descripcion, m.month_key, m.month_amount,
       sum(e.month_amount) FILTER (year(e.day) = year(m.day)) AS year_to_date,
       sum(e.month_amount) FILTER (year(e.day) = year(m.day) - 1) AS prior_year_to_date
FROM months m JOIN months e USING (id_nombre_identidad, id_descripcion)
WHERE month(e.day) <= month(m.day)
GROUP BY ALL
