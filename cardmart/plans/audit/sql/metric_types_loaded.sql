WITH metrics(id_tipo_metrica, tipo_metrica, medida, metrica_descripcion) AS (VALUES
    (1, 'Monto financiero', 'Pesos (COP)',
     'Valores monetarios absolutos (Saldos, comisiones, tasas)'),
    (2, 'Cantidad / Conteo', 'Unidades', 'Conteos físicos (Número de tarjetas, transacciones)')
)
SELECT id_tipo_metrica, tipo_metrica, medida, metrica_descripcion, count(*) AS row_count
FROM card_fact LEFT JOIN metrics USING (id_tipo_metrica)
GROUP BY ALL
