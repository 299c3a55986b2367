SELECT tipoentidad AS id_tipo_entidad, fechacorte AS fecha_corte, cod_uca, subcuenta AS id_concepto,
       persona_natural, persona_juridica, total_tarjetas,
       CASE WHEN nombreentidad IS NOT NULL
            THEN dense_rank() OVER (ORDER BY nombreentidad NULLS LAST) END AS id_nombre_identidad,
       CASE WHEN descripcion IS NOT NULL
            THEN dense_rank() OVER (ORDER BY descripcion NULLS LAST) END AS id_descr_detallada,
       descripcion
FROM card_raw
