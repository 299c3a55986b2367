WITH uses AS (
    SELECT unnest(['id_tipo_entidad', 'cod_uca', 'id_nombre_identidad', 'id_descripcion'])
               AS key_column,
           unnest([id_tipo_entidad, cod_uca, id_nombre_identidad, id_descripcion]) AS key_value,
           false AS listed, valor
    FROM card_fact
    UNION ALL SELECT 'id_tipo_entidad', id_tipo_entidad, true, NULL FROM dim_institution_type
    UNION ALL SELECT 'cod_uca', cod_uca, true, NULL FROM dim_franchise
    UNION ALL SELECT 'id_nombre_identidad', id_nombre_identidad, true, NULL FROM dim_institution
    UNION ALL SELECT 'id_descripcion', id_descripcion, true, NULL FROM dim_description
    UNION ALL
    SELECT unnest(['id_tipo_entidad', 'cod_uca', 'id_nombre_identidad', 'id_descripcion']),
           NULL, true, NULL
)
SELECT key_column, key_value,
       CASE WHEN key_value IS NULL THEN 'unknown'
            WHEN bool_or(listed) THEN 'listed'
            ELSE 'inferred' END AS origin,
       count(*) FILTER (NOT listed) AS fact_rows, sum(valor) AS total_valor
FROM uses
GROUP BY key_column, key_value
