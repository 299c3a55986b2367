WITH totals AS (
    SELECT id_nombre_identidad, nombre_entidad, {{fact_totals}}
    FROM card_fact JOIN dim_institution USING (id_nombre_identidad)
    WHERE id_descripcion IN (60, 19, 20, 22)
    GROUP BY ALL
)
SELECT *, {{risk_index}} AS risk_index,
       CASE WHEN {{risk_score}} IS NOT NULL
            THEN dense_rank() OVER riskiest END::INTEGER AS risk_rank
FROM totals
WINDOW riskiest AS (ORDER BY {{risk_score}} DESC NULLS LAST)
