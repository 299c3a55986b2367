WITH dates AS (
    SELECT fechacorte, bool_or(stored) AS stored
    FROM (SELECT fechacorte, true AS stored FROM card_raw
          UNION SELECT fechacorte, false FROM card_deliveries)
    WHERE fechacorte IS NOT NULL
    GROUP BY 1
)
SELECT {{date_key}} AS id_fecha, fechacorte AS fecha_corte,
       fechacorte = max(fechacorte) OVER same_month AS final_mes,
       CASE WHEN NOT stored THEN 'inserted'
            WHEN fechacorte = max(fechacorte) FILTER (stored) OVER same_month AND NOT final_mes
                THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM dates
WINDOW same_month AS (PARTITION BY last_day(fechacorte))
