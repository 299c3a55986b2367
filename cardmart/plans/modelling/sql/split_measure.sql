SELECT id_tipo_entidad, cod_uca, id_nombre_identidad, id_descripcion, id_tipo_metrica, id_fecha,
       CASE WHEN id_tipo_metrica = 1 THEN valor END AS monto_total,
       CASE WHEN id_tipo_metrica = 2 THEN valor END AS cantidad_tarjetas
FROM card_fact
