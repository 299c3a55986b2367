SELECT 'descriptions' AS report_name, count(*) AS row_count FROM dim_description
UNION ALL SELECT 'count_labels', count(*) FROM dim_description WHERE descripcion IN (
    SELECT descripcion_concepto FROM dim_concept
    WHERE id_concepto IN (5, 10, 15, 20, 25, 30, 110, 115))
UNION ALL SELECT 'preview', least(count(*), 10) FROM card_fact
    JOIN dim_description USING (id_descripcion)
    JOIN dim_institution USING (id_nombre_identidad)
    JOIN dim_franchise USING (cod_uca)
    WHERE id_descripcion = 60
UNION ALL SELECT 'metric_types', count(DISTINCT id_tipo_metrica) FROM card_fact
UNION ALL SELECT 'metric_sample', least(count(*) FILTER (id_tipo_metrica = 1), 10)
                                  + least(count(*) FILTER (id_tipo_metrica = 2), 10)
    FROM card_fact JOIN dim_description USING (id_descripcion)
UNION ALL SELECT 'orphans', count(*) FROM (
    SELECT DISTINCT id_descripcion FROM card_fact ANTI JOIN dim_description USING (id_descripcion))
UNION ALL SELECT 'code_labels', count(*) FROM (SELECT DISTINCT subcuenta, descripcion FROM card_raw)
UNION ALL SELECT 'dates', count(DISTINCT day) FROM ({{dated_fact}})
