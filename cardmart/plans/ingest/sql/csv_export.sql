SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0"
FROM (
    SELECT f.* EXCLUDE (day), nombre_entidad, day AS fecha_corte,
           day = max(day) OVER (PARTITION BY year(day), month(day)) AS final_mes
    FROM ({{dated_fact}}) f LEFT JOIN dim_institution USING (id_nombre_identidad)
)
