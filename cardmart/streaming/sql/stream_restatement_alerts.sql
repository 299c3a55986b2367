SELECT nombreentidad, fechacorte, delivery_id,
       lag(delivery_id) OVER versions AS previous_delivery_id,
       portfolio, lag(portfolio) OVER versions AS previous_portfolio
FROM (SELECT nombreentidad, fechacorte, delivery_id, sum(total_tarjetas) AS portfolio
      FROM (SELECT DISTINCT * FROM card_deliveries) WHERE subcuenta = 85 GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW versions AS (PARTITION BY nombreentidad, fechacorte ORDER BY delivery_id)
QUALIFY abs(portfolio - previous_portfolio) * 100 > abs(previous_portfolio)
