SELECT nombre_tipo_entidad, nombre_entidad, nombre_uca, descripcion, id_tipo_metrica, id_fecha,
       persona_natural, persona_juridica, valor
FROM card_fact
JOIN dim_institution_type USING (id_tipo_entidad)
JOIN dim_institution USING (id_nombre_identidad)
JOIN dim_franchise USING (cod_uca)
JOIN dim_description USING (id_descripcion)
