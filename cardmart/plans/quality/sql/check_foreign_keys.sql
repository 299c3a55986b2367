WITH links AS (
    SELECT 'id_tipo_entidad' AS key_column, id_tipo_entidad AS key_value,
           id_tipo_entidad IN (SELECT id_tipo_entidad FROM dim_institution_type) AS valid
    FROM card_fact
    UNION ALL SELECT 'cod_uca', cod_uca, cod_uca IN (SELECT cod_uca FROM dim_franchise)
    FROM card_fact
    UNION ALL SELECT 'id_nombre_identidad', id_nombre_identidad,
                     id_nombre_identidad IN (SELECT id_nombre_identidad FROM dim_institution)
    FROM card_fact
    UNION ALL SELECT 'id_descripcion', id_descripcion,
                     id_descripcion IN (SELECT id_descripcion FROM dim_description)
    FROM card_fact
    UNION ALL SELECT 'id_tipo_metrica', id_tipo_metrica, id_tipo_metrica IN (1, 2) FROM card_fact
    UNION ALL SELECT 'id_fecha', id_fecha, day IS NOT NULL FROM ({{dated_fact}})
)
SELECT key_column, count(links.key_column) AS fact_rows,
       count(links.key_column) FILTER (valid IS NOT TRUE) AS orphan_rows,
       count(links.key_column) FILTER (key_value IS NULL) AS null_rows,
       count(DISTINCT key_value) FILTER (valid IS NOT TRUE) + least(null_rows, 1) AS orphan_keys
FROM (SELECT unnest(['id_tipo_entidad', 'cod_uca', 'id_nombre_identidad', 'id_descripcion',
                     'id_tipo_metrica', 'id_fecha']) AS key_column)
LEFT JOIN links USING (key_column)
GROUP BY 1
