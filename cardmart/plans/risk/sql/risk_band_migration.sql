WITH months AS (
    SELECT id_nombre_identidad, day, round({{risk_index}}, 12) AS level,
           CASE WHEN level <= 0.025 THEN 'low' WHEN level <= 0.05 THEN 'watch'
                WHEN level <= 0.1 THEN 'high' ELSE 'critical' END AS band
    FROM (SELECT id_nombre_identidad, day, {{fact_totals}} FROM ({{dated_fact}}) GROUP BY ALL)
    WHERE level IS NOT NULL
    QUALIFY day = max(day) OVER (PARTITION BY id_nombre_identidad, last_day(day))
)
SELECT a.band AS from_band, b.band AS to_band, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.band) AS share
FROM months a JOIN months b USING (id_nombre_identidad)
WHERE date_diff('month', a.day, b.day) = 3
GROUP BY 1, 2
