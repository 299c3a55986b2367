WITH quarters AS (
    SELECT id_nombre_identidad, date_trunc('quarter', day) AS start, max(id_fecha) AS closing_fecha,
           last(balance ORDER BY day) AS closing_balance,
           sum(balance)::DOUBLE / count(*) AS average_balance
    FROM ({{portfolio_balances}})
    GROUP BY ALL
)
SELECT q.id_nombre_identidad, year(q.start)::INTEGER AS cutoff_year,
       quarter(q.start)::INTEGER AS quarter_no, q.closing_fecha,
       p.closing_balance AS opening_balance, q.closing_balance, q.average_balance
FROM quarters q
LEFT JOIN quarters p ON p.id_nombre_identidad = q.id_nombre_identidad
                    AND p.start = q.start - INTERVAL 3 MONTH
