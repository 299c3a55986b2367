SELECT nombre_entidad, row_number() OVER (ORDER BY nombre_entidad NULLS LAST) AS id_nombre_identidad
FROM (SELECT DISTINCT nombreentidad AS nombre_entidad FROM card_raw)
