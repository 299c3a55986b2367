WITH filings AS (
    SELECT side, nombreentidad, fechacorte, {{raw_totals}}, {{risk_index}} AS risk_index
    FROM (SELECT 'new' AS side, * FROM card_raw UNION ALL SELECT 'old', * FROM card_raw_prior)
    GROUP BY 1, 2, 3
)
SELECT nombreentidad, fechacorte, o.portfolio AS old_portfolio, n.portfolio AS new_portfolio,
       o.impairment AS old_impairment, n.impairment AS new_impairment,
       o.risk_index AS old_index, n.risk_index AS new_index
FROM filings o JOIN filings n USING (nombreentidad, fechacorte)
WHERE o.side = 'old' AND n.side = 'new'
  AND (o.portfolio IS DISTINCT FROM n.portfolio OR o.impairment IS DISTINCT FROM n.impairment)
