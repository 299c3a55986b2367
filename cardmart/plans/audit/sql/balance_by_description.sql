SELECT descripcion, sum(valor) AS total_valor
FROM card_fact JOIN dim_description USING (id_descripcion)
WHERE id_fecha = 20260712 AND contains(descripcion, 'Saldo')
GROUP BY ALL
