-- Misread every month end of the calendar, and look the download's dates up among the results.
WITH misreadings AS (
    SELECT month_end,
           (make_date(year(month_end), 1, month(month_end)) + to_months(day(month_end) - 1))::DATE
               AS fechacorte
    FROM (SELECT last_day(DATE '0001-01-01' + to_months(range)) AS month_end FROM range(9999 * 12))
)
SELECT fechacorte, coalesce(month_end, fechacorte) AS repaired_date,
       month_end IS NOT NULL AS misread, row_count,
       sum(row_count) OVER (PARTITION BY coalesce(month_end, fechacorte))::BIGINT AS rows_after
FROM (SELECT fechacorte, count(*) AS row_count FROM card_raw_prior GROUP BY ALL)
LEFT JOIN misreadings USING (fechacorte)
