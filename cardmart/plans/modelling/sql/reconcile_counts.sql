SELECT count(*) AS total_registros, 'ANALISIS (Tabla Hechos)' AS origen_datos FROM card_fact
UNION ALL
SELECT count(*), 'ORIGINAL (Tabla Cruda)' FROM card_raw
