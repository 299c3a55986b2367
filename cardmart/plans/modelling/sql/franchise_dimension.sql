SELECT *, count(*) OVER (PARTITION BY cod_uca) AS rows_for_code
FROM (SELECT DISTINCT cod_uca, nombre_uca FROM card_raw)
