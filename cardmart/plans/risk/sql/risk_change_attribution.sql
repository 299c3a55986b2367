WITH dated AS ({{dated_fact}}), filings AS (
    SELECT *, {{risk_index}} AS risk_index,
           (sum(portfolio) OVER (PARTITION BY start))::DOUBLE AS market
    FROM (SELECT date_trunc('month', day) AS start, id_nombre_identidad, {{fact_totals}}
          FROM dated
          WHERE id_descripcion IN (60, 19, 20, 22)
            AND day IN (SELECT max(day) FROM dated GROUP BY last_day(day))
          GROUP BY ALL)
    QUALIFY market <> 0
), ends AS (
    SELECT 1 AS sign, * FROM filings
    UNION ALL
    SELECT -1, * REPLACE (start + INTERVAL 1 MONTH AS start) FROM filings
)
SELECT strftime(start, '%Y%m')::INTEGER AS month_key, id_nombre_identidad,
       coalesce(sum(sign * impairment::DOUBLE / market), 0) AS contribution,
       CASE WHEN count(risk_index) = 2
            THEN avg(portfolio::DOUBLE / market) * sum(sign * risk_index) ELSE 0 END AS rate_effect,
       contribution - rate_effect AS mix_effect
FROM ends
WHERE start IN (SELECT start FROM ends GROUP BY start HAVING count(DISTINCT sign) = 2)
GROUP BY 1, 2
