WITH totals AS (
    SELECT cod_uca, id_nombre_identidad, {{fact_totals}}
    FROM card_fact
    WHERE id_descripcion IN (60, 19, 20, 22) AND id_tipo_entidad IN (1, 4)
      AND id_fecha BETWEEN 20250101 AND 20251231
      AND cod_uca IS NOT NULL AND id_nombre_identidad IS NOT NULL
    GROUP BY ALL
)
SELECT *, {{risk_index}} AS risk_index,
       CASE WHEN {{risk_score}} IS NOT NULL
            THEN dense_rank() OVER riskiest END::INTEGER AS risk_rank
FROM totals
WINDOW riskiest AS (PARTITION BY cod_uca ORDER BY {{risk_score}} DESC NULLS LAST)
