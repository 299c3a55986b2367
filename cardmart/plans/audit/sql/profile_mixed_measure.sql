SELECT id_descripcion, id_tipo_metrica, descripcion, count(*) AS row_count,
       count(*) FILTER (valor % 1 <> 0) AS fractional_rows,
       min(valor) AS min_valor, max(valor) AS max_valor, sum(valor) AS total_valor
FROM card_fact LEFT JOIN dim_description USING (id_descripcion)
GROUP BY ALL
