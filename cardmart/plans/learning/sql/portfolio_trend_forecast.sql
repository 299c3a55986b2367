-- Days are counted from the forecast date, so the forecast is the line's value at 0.
SELECT id_nombre_identidad, count(*) AS date_count,
       (count(*) * sum(x * balance) - sum(x) * sum(balance))::DOUBLE
           / (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS slope_per_day,
       max(day) + 90 AS forecast_date,
       sum(balance)::DOUBLE / count(*) - slope_per_day * (sum(x)::DOUBLE / count(*)) AS forecast
FROM (SELECT *, day - max(day) OVER (PARTITION BY id_nombre_identidad) - 90 AS x
      FROM ({{portfolio_balances}}))
GROUP BY 1
HAVING count(*) >= 6
