WITH rebuilt AS ({{rebuilt_fact}})
SELECT side, count(*) AS surplus, * EXCLUDE (side)
FROM (SELECT 'rebuilt' AS side, * FROM (FROM rebuilt EXCEPT ALL FROM card_fact)
      UNION ALL
      SELECT 'published', * FROM (FROM card_fact EXCEPT ALL FROM rebuilt))
GROUP BY ALL
