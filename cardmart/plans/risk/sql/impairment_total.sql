SELECT * EXCLUDE (portfolio)
FROM (SELECT id_nombre_identidad, id_fecha, {{fact_totals}} FROM card_fact GROUP BY ALL)
