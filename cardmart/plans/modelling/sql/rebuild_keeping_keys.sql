WITH institutions AS (
    SELECT nombre_entidad AS nombreentidad, min(id_nombre_identidad) AS id_nombre_identidad
    FROM dim_institution GROUP BY 1
    UNION ALL
    SELECT nombreentidad, (SELECT coalesce(max(id_nombre_identidad), 0) FROM dim_institution)
                          + row_number() OVER (ORDER BY nombreentidad NULLS LAST)
    FROM (SELECT nombreentidad FROM card_raw EXCEPT SELECT nombre_entidad FROM dim_institution)
), descriptions AS (
    SELECT descripcion, min(id_descripcion) AS id_descripcion FROM dim_description GROUP BY 1
    UNION ALL
    SELECT descripcion, (SELECT coalesce(max(id_descripcion), 0) FROM dim_description)
                        + row_number() OVER (ORDER BY descripcion NULLS LAST)
    FROM (SELECT descripcion FROM card_raw EXCEPT SELECT descripcion FROM dim_description)
)
SELECT tipoentidad AS id_tipo_entidad, cod_uca, {{natural_number}} AS persona_natural,
       persona_juridica, total_tarjetas AS valor, id_nombre_identidad, id_descripcion,
       {{metric_type}} AS id_tipo_metrica, {{date_key}} AS id_fecha
FROM card_raw
LEFT JOIN institutions USING (nombreentidad)
LEFT JOIN descriptions USING (descripcion)
