SELECT id_descripcion, count(*) AS row_count
FROM card_fact ANTI JOIN dim_description USING (id_descripcion)
GROUP BY ALL
