SELECT id_fecha, portfolio, impairment, {{risk_index}} AS risk_index, institutions
FROM (SELECT id_fecha, {{fact_totals}}, count(DISTINCT id_nombre_identidad) AS institutions
      FROM card_fact WHERE id_descripcion IN (60, 19, 20, 22) GROUP BY ALL)
