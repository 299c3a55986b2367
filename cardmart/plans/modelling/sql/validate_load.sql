SELECT count(*) AS total_registros, 'ANALISIS (Tabla Hechos)' AS origen_datos,
       sum(total_tarjetas) AS total_valor, count({{natural_number}}) AS natural_filled,
       sum({{natural_number}}) AS total_natural
FROM card_raw
UNION ALL
SELECT count(*), 'ORIGINAL (Tabla Cruda)', sum(total_tarjetas), count(persona_natural), NULL
FROM card_raw
