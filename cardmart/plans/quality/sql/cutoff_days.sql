SELECT download, day(fechacorte)::INTEGER AS dia_num, count(DISTINCT fechacorte) AS date_count,
       count(DISTINCT fechacorte) FILTER (fechacorte = last_day(fechacorte)) AS month_ends,
       count(*) AS row_count
FROM (SELECT 'current' AS download, * FROM card_raw UNION ALL SELECT 'prior', * FROM card_raw_prior)
WHERE fechacorte IS NOT NULL
GROUP BY ALL
