SELECT candidate, key_value, count(*) AS row_count,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem
FROM (
    SELECT 'stored_franchise' AS candidate, cod_uca AS key_value FROM dim_franchise
    UNION ALL SELECT 'feed_line', line_id FROM card_deliveries
    UNION ALL SELECT 'raw_franchise', cod_uca FROM card_raw GROUP BY cod_uca, nombre_uca
    UNION ALL SELECT 'raw_institution', codigoentidad
              FROM card_raw GROUP BY codigoentidad, nombreentidad
)
GROUP BY candidate, key_value
HAVING key_value IS NULL OR count(*) > 1
