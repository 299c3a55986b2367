SELECT subcuenta, id_concepto IS NOT NULL AS listed,
       CASE WHEN id_concepto IS NULL THEN 1 ELSE {{metric_type}} END AS id_tipo_metrica,
       count(*) AS row_count, count(*) FILTER (total_tarjetas % 1 = 0) AS whole_rows,
       sum(total_tarjetas) AS total
FROM card_raw LEFT JOIN dim_concept ON subcuenta = id_concepto
GROUP BY ALL
