SELECT descripcion, row_number() OVER (ORDER BY descripcion NULLS LAST) AS id_descripcion
FROM (SELECT DISTINCT descripcion FROM card_raw)
