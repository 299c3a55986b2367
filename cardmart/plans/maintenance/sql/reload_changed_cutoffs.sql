WITH copies AS (
    SELECT {{raw_order}},
           count(*) FILTER (side = 'old') AS old_copies,
           count(*) FILTER (side = 'new') AS new_copies
    FROM (SELECT 'new' AS side, * FROM card_raw UNION ALL SELECT 'old', * FROM card_raw_prior)
    GROUP BY ALL
)
SELECT fechacorte,
       CASE WHEN sum(old_copies) = 0 THEN 'added' WHEN sum(new_copies) = 0 THEN 'removed'
            WHEN bool_and(old_copies = new_copies) THEN 'kept' ELSE 'replaced' END AS change_kind,
       sum(old_copies)::BIGINT AS rows_before, sum(new_copies)::BIGINT AS rows_after
FROM copies
GROUP BY 1
