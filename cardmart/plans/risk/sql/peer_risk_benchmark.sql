WITH members AS (
    SELECT *, {{risk_index}} AS risk_index,
           median({{risk_index}}) OVER (PARTITION BY id_fecha, id_tipo_entidad) AS type_median
    FROM (SELECT id_fecha, id_tipo_entidad, id_nombre_identidad, {{fact_totals}}
          FROM card_fact GROUP BY ALL)
    WHERE portfolio > 0 AND COLUMNS(*) IS NOT NULL
)
SELECT m.id_fecha, m.id_tipo_entidad, m.id_nombre_identidad, m.risk_index,
       count(p.portfolio) AS peer_count,
       sum(p.impairment)::DOUBLE / sum(p.portfolio)::DOUBLE AS peer_index,
       avg((round(p.risk_index, 12) < round(m.risk_index, 12))::INTEGER) AS safer_share,
       m.type_median
FROM members m
LEFT JOIN members p ON p.id_fecha = m.id_fecha AND p.id_tipo_entidad = m.id_tipo_entidad
                   AND p.id_nombre_identidad <> m.id_nombre_identidad
GROUP BY ALL
