WITH figures AS (
    SELECT tipoentidad, nombreentidad AS nombre_entidad, cod_uca, {{date_key}} AS id_fecha,
           CASE WHEN descripcion = 'Saldo de cartera' THEN total_tarjetas END AS owed,
           CASE WHEN descripcion <> 'Saldo de cartera' THEN total_tarjetas END AS impaired
    FROM card_raw
    WHERE descripcion IN ('Saldo de cartera', 'Mora sobre saldo', 'Baja de cartera principal',
                          'Baja de cartera accesorios')
), banks AS (
    SELECT id_fecha, nombre_entidad, sum(owed) AS portfolio, sum(impaired) AS impairment,
           sum(owed)::DOUBLE / nullif(sum(sum(owed)) OVER (), 0)::DOUBLE AS market_share
    FROM figures
    WHERE tipoentidad = 1 AND id_fecha = 20260712
    GROUP BY id_fecha, nombre_entidad
), reports AS (
    SELECT 'health' AS report_name, id_fecha, sum(owed) AS portfolio, sum(impaired) AS impairment
    FROM figures
    GROUP BY id_fecha
    UNION ALL BY NAME
    SELECT 'risk_view' AS report_name, nombre_entidad, cod_uca,
           sum(owed) AS portfolio, sum(impaired) AS impairment
    FROM figures
    WHERE nombre_entidad IS NOT NULL AND cod_uca IS NOT NULL
    GROUP BY nombre_entidad, cod_uca
    UNION ALL BY NAME
    SELECT 'top_banks' AS report_name, *,
           (row_number() OVER (ORDER BY portfolio DESC, nombre_entidad))::INTEGER AS place
    FROM banks
    WHERE nombre_entidad IS NOT NULL AND portfolio IS NOT NULL
    QUALIFY place <= 5
)
SELECT report_name, id_fecha, nombre_entidad, cod_uca, portfolio, impairment,
       {{risk_index}} AS risk_index, place, market_share
FROM reports
