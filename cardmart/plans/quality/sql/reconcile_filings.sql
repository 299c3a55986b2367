SELECT id_nombre_identidad, id_fecha,
       count(*) FILTER (is_rebuilt) AS rebuilt_rows,
       count(*) FILTER (NOT is_rebuilt) AS published_rows,
       sum(valor) FILTER (is_rebuilt) AS rebuilt_total,
       sum(valor) FILTER (NOT is_rebuilt) AS published_total
FROM (SELECT true AS is_rebuilt, * FROM ({{rebuilt_fact}}) UNION ALL SELECT false, * FROM card_fact)
GROUP BY 1, 2
HAVING rebuilt_rows <> published_rows OR rebuilt_total IS DISTINCT FROM published_total
