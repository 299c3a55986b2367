SELECT descripcion, sum(valor) AS total_valor
FROM card_fact
JOIN dim_description USING (id_descripcion)
SEMI JOIN dim_institution USING (id_nombre_identidad)
WHERE id_fecha = 20260712 AND id_nombre_identidad = 28 AND contains(descripcion, 'Saldo')
GROUP BY ALL
