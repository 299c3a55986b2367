WITH totals AS (
    SELECT id_fecha, id_tipo_entidad, holder, {{fact_totals}}
    FROM (SELECT 'persona_natural' AS holder, * REPLACE (persona_natural AS valor) FROM card_fact
          UNION ALL
          SELECT 'persona_juridica', * REPLACE (persona_juridica AS valor) FROM card_fact)
    WHERE id_descripcion IN (60, 19, 20, 22)
    GROUP BY ALL
)
SELECT *, {{risk_index}} AS risk_index,
       CASE WHEN count(portfolio) OVER holders = 2
            THEN portfolio::DOUBLE / nullif(sum(portfolio) OVER holders, 0)::DOUBLE END
           AS portfolio_share
FROM totals
WINDOW holders AS (PARTITION BY id_fecha, id_tipo_entidad)
