SELECT *, {{risk_index}} AS risk_index
FROM (
    SELECT grouping(id_tipo_entidad, cod_uca, cutoff_year)::INTEGER AS rollup_level,
           id_tipo_entidad, cod_uca, cutoff_year, {{fact_totals}}
    FROM (SELECT *, id_fecha // 10000 AS cutoff_year FROM card_fact)
    WHERE id_descripcion IN (60, 19, 20, 22)
    GROUP BY CUBE (id_tipo_entidad, cod_uca, cutoff_year)
    HAVING count(*) > 0
)
