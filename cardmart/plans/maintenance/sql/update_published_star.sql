SELECT nombreentidad AS nombre_entidad, descripcion, fechacorte AS fecha_corte,
       tipoentidad AS id_tipo_entidad, cod_uca, {{natural_number}} AS persona_natural,
       persona_juridica, total_tarjetas AS valor, {{metric_type}} AS id_tipo_metrica
FROM ({{merged_raw}})
