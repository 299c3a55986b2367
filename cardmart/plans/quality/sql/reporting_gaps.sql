WITH filed AS (
    SELECT *, lead(start) OVER (PARTITION BY id_nombre_identidad ORDER BY start) AS next_start
    FROM (SELECT DISTINCT id_nombre_identidad, date_trunc('month', day) AS start
          FROM ({{dated_fact}}) WHERE id_nombre_identidad IS NOT NULL AND day IS NOT NULL)
)
SELECT id_nombre_identidad,
       strftime(start + INTERVAL 1 MONTH, '%Y%m')::INTEGER AS first_missing,
       strftime(next_start - INTERVAL 1 MONTH, '%Y%m')::INTEGER AS last_missing,
       (date_diff('month', start, next_start) - 1)::INTEGER AS months_missing
FROM filed
WHERE months_missing > 0
