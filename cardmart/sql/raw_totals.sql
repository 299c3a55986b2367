sum(total_tarjetas) FILTER (subcuenta = 85) AS portfolio,
sum(total_tarjetas) FILTER (subcuenta IN (65, 75, 80)) AS impairment
