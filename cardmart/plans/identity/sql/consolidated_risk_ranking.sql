SELECT *, {{risk_index}} AS risk_index,
       CASE WHEN {{risk_index}} IS NOT NULL
            THEN dense_rank() OVER riskiest END::INTEGER AS risk_rank
FROM (SELECT cluster_name, count(DISTINCT nombreentidad) AS name_count, {{raw_totals}}
      FROM card_raw JOIN ({{name_clusters}}) USING (nombreentidad)
      GROUP BY ALL)
WINDOW riskiest AS (ORDER BY round({{risk_index}}, 12) DESC NULLS LAST)
