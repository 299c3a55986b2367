SELECT tipoentidad AS id_tipo_entidad, cod_uca, {{natural_number}} AS persona_natural,
       persona_juridica, total_tarjetas AS valor,
       CASE WHEN nombreentidad IS NOT NULL
            THEN dense_rank() OVER (ORDER BY nombreentidad NULLS LAST) END AS id_nombre_identidad,
       CASE WHEN descripcion IS NOT NULL
            THEN dense_rank() OVER (ORDER BY descripcion NULLS LAST) END AS id_descripcion,
       {{metric_type}} AS id_tipo_metrica, {{date_key}} AS id_fecha, descripcion
FROM card_raw
