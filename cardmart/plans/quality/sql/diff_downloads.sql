SELECT side, count(*) AS surplus, {{raw_order}}
FROM (SELECT 'current' AS side, * FROM (FROM card_raw EXCEPT ALL FROM card_raw_prior)
      UNION ALL
      SELECT 'prior', * FROM (FROM card_raw_prior EXCEPT ALL FROM card_raw))
GROUP BY ALL
