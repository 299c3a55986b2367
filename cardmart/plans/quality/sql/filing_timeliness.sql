SELECT nombreentidad, count(*) AS filings, count(*) FILTER (delay > 30) AS late_filings,
       count(*) FILTER (versions > 1) AS restated_filings, avg(delay) AS mean_delay_days,
       max(delay)::INTEGER AS longest_delay_days
FROM (SELECT nombreentidad, fechacorte, count(DISTINCT delivery_id) AS versions,
             min(make_timestamp(epoch_us(sent_at))::DATE - fechacorte) AS delay
      FROM card_deliveries GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
