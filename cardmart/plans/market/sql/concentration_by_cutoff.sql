WITH ranked AS (
    SELECT *, row_number() OVER largest AS n, sum(portfolio) OVER largest AS reached,
           sum(portfolio) OVER (PARTITION BY id_fecha) AS market
    FROM (SELECT id_fecha, id_nombre_identidad, {{fact_totals}} FROM card_fact GROUP BY ALL)
    WHERE id_fecha IS NOT NULL AND id_nombre_identidad IS NOT NULL AND portfolio > 0
    WINDOW largest AS (PARTITION BY id_fecha ORDER BY portfolio DESC, id_nombre_identidad)
)
SELECT id_fecha, count(*) AS institutions, market,
       sum((portfolio::DOUBLE / market::DOUBLE) ** 2) AS hhi,
       (sum(portfolio) FILTER (n <= 5))::DOUBLE / market::DOUBLE AS top5_share,
       min(n) FILTER (reached * 5 >= market * 4) AS institutions_for_80
FROM ranked
GROUP BY id_fecha, market
