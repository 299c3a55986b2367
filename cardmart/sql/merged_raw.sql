-- The current download with the feed's newest version of each filing in place of the stored one.
WITH newest AS (
    SELECT * EXCLUDE (line_id, delivery_id, sent_at)
    FROM (SELECT DISTINCT * FROM card_deliveries)
    WHERE nombreentidad IS NOT NULL AND fechacorte IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY nombreentidad, fechacorte)
)
SELECT * FROM card_raw ANTI JOIN newest USING (nombreentidad, fechacorte)
UNION ALL
SELECT * FROM newest
