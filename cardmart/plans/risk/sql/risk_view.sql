WITH totals AS (
    SELECT id_nombre_identidad, nombre_entidad, cod_uca, {{fact_totals}},
           sum(valor) FILTER (id_descripcion = 19) AS arrears,
           sum(valor) FILTER (id_descripcion IN (20, 22)) AS write_offs
    FROM card_fact JOIN dim_institution USING (id_nombre_identidad)
    WHERE id_descripcion IN (60, 19, 20, 22) AND cod_uca IS NOT NULL
    GROUP BY ALL
)
SELECT id_nombre_identidad, nombre_entidad, cod_uca,
       (SELECT min(nombre_uca) FROM dim_franchise f WHERE f.cod_uca = totals.cod_uca) AS nombre_uca,
       portfolio, arrears, write_offs, impairment, {{risk_index}} AS risk_index
FROM totals
