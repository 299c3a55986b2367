SELECT c.id_fecha, b.id_nombre_identidad, b.id_fecha AS source_fecha,
       (c.day - b.day)::INTEGER AS age_days, b.balance AS portfolio
FROM (SELECT DISTINCT id_fecha, day FROM ({{dated_fact}})) c
JOIN ({{portfolio_balances}}) b ON c.day - b.day BETWEEN 0 AND 92
QUALIFY b.day = max(b.day) OVER (PARTITION BY c.id_fecha, b.id_nombre_identidad)
