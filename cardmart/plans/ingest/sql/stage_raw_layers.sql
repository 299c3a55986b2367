SELECT layer, fechacorte AS fecha_corte, column_count, count(*) AS row_count,
       sum(total_tarjetas) AS total
FROM (SELECT 'datos_originales' AS layer, 11 AS column_count, * FROM card_raw
      UNION ALL
      SELECT 'datos_tarjetas', 10, * FROM card_raw)
GROUP BY ALL
