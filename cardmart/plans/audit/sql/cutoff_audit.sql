WITH audited AS (
    SELECT * FROM card_fact JOIN dim_description USING (id_descripcion) WHERE id_fecha = 20260712
)
SELECT 'portfolio_rows' AS report_name, count(*) AS row_count, sum(valor) AS total_valor
FROM audited JOIN dim_institution USING (id_nombre_identidad) JOIN dim_franchise USING (cod_uca)
WHERE contains(descripcion, 'cartera')
UNION ALL
SELECT 'balances', count(DISTINCT descripcion), sum(valor)
FROM audited WHERE contains(descripcion, 'Saldo')
UNION ALL
SELECT 'entity_balances', count(DISTINCT descripcion), sum(valor)
FROM audited SEMI JOIN dim_institution USING (id_nombre_identidad)
WHERE contains(descripcion, 'Saldo') AND id_nombre_identidad = 28
UNION ALL
SELECT 'cutoff_days', count(DISTINCT day(day)), NULL FROM ({{dated_fact}})
