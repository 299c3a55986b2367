WITH newest AS (
    SELECT * EXCLUDE (line_id, delivery_id)
    FROM ({{delivered_fact}})
    WHERE id_nombre_identidad IS NOT NULL AND id_fecha IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id_nombre_identidad, id_fecha)
)
SELECT * FROM card_fact ANTI JOIN newest USING (id_nombre_identidad, id_fecha)
UNION ALL
SELECT * FROM newest
