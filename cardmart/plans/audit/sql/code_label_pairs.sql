SELECT subcuenta, descripcion, descripcion_concepto,
       coalesce(descripcion = descripcion_concepto, false) AS same_text, count(*) AS row_count
FROM card_raw LEFT JOIN dim_concept ON subcuenta = id_concepto
GROUP BY ALL
