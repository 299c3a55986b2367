SELECT sent_day, tipoentidad, count(DISTINCT line_id) AS line_count,
       count(*) - count(DISTINCT line_id) AS resent_rows, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT line_id) FILTER (sent_day - fechacorte > 30) AS overdue_lines
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM card_deliveries)
GROUP BY ALL
