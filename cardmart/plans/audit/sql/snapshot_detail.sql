SELECT rank() OVER (ORDER BY valor DESC NULLS FIRST) AS place, nombre_entidad, nombre_uca, id_fecha,
       persona_natural, persona_juridica, descripcion, valor
FROM card_fact
JOIN dim_description USING (id_descripcion)
JOIN dim_institution USING (id_nombre_identidad)
JOIN dim_franchise USING (cod_uca)
WHERE id_fecha = 20260712 AND contains(descripcion, 'cartera')
