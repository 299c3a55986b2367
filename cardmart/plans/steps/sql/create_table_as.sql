SELECT id_nombre_identidad, id_fecha, id_tipo_metrica, count(*) AS row_count,
       sum(valor) AS total_valor
FROM card_fact
GROUP BY ALL
