WITH filings AS (
    SELECT id_nombre_identidad, id_fecha, {{fact_totals}}
    FROM card_fact
    GROUP BY ALL
), described AS (
    SELECT id_nombre_identidad, id_fecha, id_descripcion, sum(valor) AS total_valor,
           sum(valor) FILTER (id_tipo_metrica = 1) AS money
    FROM card_fact
    WHERE id_descripcion IS NOT NULL
    GROUP BY ALL
)
SELECT id_nombre_identidad, id_fecha, id_descripcion, total_valor, portfolio, impairment,
       {{risk_index}} AS risk_index,
       money::DOUBLE / nullif(portfolio, 0)::DOUBLE AS portfolio_ratio
FROM described JOIN filings USING (id_nombre_identidad, id_fecha)
