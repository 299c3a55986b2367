-- Each institution's portfolio on each real date.
SELECT id_nombre_identidad, id_fecha, day, sum(valor) AS balance
FROM ({{dated_fact}})
WHERE id_descripcion = 60 AND valor IS NOT NULL AND id_nombre_identidad IS NOT NULL
  AND day IS NOT NULL
GROUP BY ALL
