SELECT id_nombre_identidad, id_fecha,
       portfolio::DOUBLE / nullif(portfolio + unused, 0)::DOUBLE AS credit_use,
       spent::DOUBLE / nullif(purchases, 0)::DOUBLE AS average_purchase,
       portfolio::DOUBLE / nullif(cards, 0)::DOUBLE AS balance_per_card,
       cancelled::DOUBLE / nullif(cards, 0)::DOUBLE AS cancellation_rate
FROM (
    SELECT id_nombre_identidad, id_fecha,
           sum(valor) FILTER (id_descripcion = 60) AS portfolio,
           sum(valor) FILTER (id_descripcion = 54) AS unused,
           sum(valor) FILTER (id_descripcion = 41) AS spent,
           sum(valor) FILTER (id_descripcion = 33) AS purchases,
           sum(valor) FILTER (id_descripcion = 7) AS cards,
           sum(valor) FILTER (id_descripcion = 12) AS cancelled
    FROM card_fact
    WHERE id_descripcion IN (60, 54, 41, 33, 7, 12)
      AND id_nombre_identidad IS NOT NULL AND id_fecha IS NOT NULL
    GROUP BY ALL
)
