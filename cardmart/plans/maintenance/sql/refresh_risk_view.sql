WITH views AS (
    SELECT side, nombreentidad, cod_uca, fechacorte, {{raw_totals}}, {{risk_index}} AS risk_index
    FROM (SELECT 'new' AS side, * FROM card_raw UNION ALL SELECT 'old', * FROM card_raw_prior)
    WHERE subcuenta IN (85, 65, 75, 80)
      AND nombreentidad IS NOT NULL AND cod_uca IS NOT NULL AND fechacorte IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT nombreentidad, cod_uca, fechacorte,
       CASE WHEN o.side IS NULL THEN 'inserted'
            WHEN n.side IS NULL THEN 'deleted'
            WHEN o.portfolio IS DISTINCT FROM n.portfolio
              OR o.impairment IS DISTINCT FROM n.impairment THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       n.portfolio, n.impairment, n.risk_index
FROM (FROM views WHERE side = 'old') o
FULL JOIN (FROM views WHERE side = 'new') n USING (nombreentidad, cod_uca, fechacorte)
