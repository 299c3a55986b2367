SELECT 'fact_tarjetas_credito_debito' AS table_name, count(*) AS row_count FROM card_raw
UNION ALL SELECT 'dim_tipo_entidad', count(*) FROM dim_institution_type
UNION ALL SELECT 'dim_nombre_entidad', count(*) FROM (SELECT DISTINCT nombreentidad FROM card_raw)
UNION ALL SELECT 'dim_uca', count(*) FROM (SELECT DISTINCT cod_uca, nombre_uca FROM card_raw)
UNION ALL SELECT 'dim_descripcion', count(*) FROM (SELECT DISTINCT descripcion FROM card_raw)
UNION ALL SELECT 'dim_metrica', 2
UNION ALL SELECT 'dim_fecha', count(DISTINCT fechacorte) FROM card_raw
