WITH ranked AS (
    SELECT id_fecha, id_nombre_identidad, {{risk_index}} AS risk_index,
           dense_rank() OVER (PARTITION BY id_fecha
                              ORDER BY round({{risk_index}}, 12) DESC)::INTEGER
               AS risk_rank
    FROM (SELECT id_fecha, id_nombre_identidad, {{fact_totals}} FROM card_fact GROUP BY ALL)
    WHERE id_fecha IS NOT NULL AND id_nombre_identidad IS NOT NULL AND {{risk_index}} IS NOT NULL
)
SELECT *, lag(id_fecha) OVER history AS previous_fecha,
       lag(risk_rank) OVER history AS previous_rank,
       lag(risk_rank) OVER history - risk_rank AS places_up
FROM ranked
WINDOW history AS (PARTITION BY id_nombre_identidad ORDER BY id_fecha)
