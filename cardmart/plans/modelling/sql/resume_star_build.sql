SELECT {{date_key}} AS id_fecha, {{metric_type}} AS id_tipo_metrica, count(*) AS row_count,
       count(DISTINCT nombreentidad) AS institutions, count(DISTINCT descripcion) AS descriptions,
       sum(total_tarjetas) AS total_valor
FROM card_raw
GROUP BY ALL
