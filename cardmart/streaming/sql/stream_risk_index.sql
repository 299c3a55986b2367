WITH newest AS (
    SELECT * FROM (SELECT DISTINCT * FROM card_deliveries)
    WHERE nombreentidad IS NOT NULL AND fechacorte IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY nombreentidad, fechacorte)
)
SELECT *, {{risk_index}} AS risk_index, coalesce(round(risk_index, 12) > 0.05, false) AS high_risk
FROM (SELECT nombreentidad, fechacorte, delivery_id, count(*) AS line_count, {{raw_totals}}
      FROM newest GROUP BY ALL)
