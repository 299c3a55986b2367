-- The fact with `day`, the calendar day that its date key names, if any.
SELECT *,
       CASE WHEN id_fecha BETWEEN 10000101 AND 99991231
            THEN try_strptime(id_fecha::VARCHAR, '%Y%m%d')::DATE END AS day
FROM card_fact
