WITH RECURSIVE indexes AS (
    SELECT id_nombre_identidad, id_fecha, {{risk_index}} AS risk_index,
           row_number() OVER (PARTITION BY id_nombre_identidad ORDER BY id_fecha) AS n
    FROM (SELECT id_nombre_identidad, id_fecha, {{fact_totals}}
          FROM ({{dated_fact}})
          WHERE id_nombre_identidad IS NOT NULL AND day IS NOT NULL
          GROUP BY ALL)
    WHERE {{risk_index}} IS NOT NULL
), smoothed AS (
    SELECT *, risk_index AS smoothed_index FROM indexes WHERE n = 1
    UNION ALL
    SELECT i.*, 0.3 * i.risk_index + 0.7 * s.smoothed_index
    FROM smoothed s
    JOIN indexes i ON i.id_nombre_identidad = s.id_nombre_identidad AND i.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
