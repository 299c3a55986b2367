WITH banks AS (
    SELECT id_nombre_identidad, sum(valor) AS portfolio,
           nullif(sum(sum(valor)) OVER (), 0)::DOUBLE AS market
    FROM card_fact
    WHERE id_tipo_entidad = 1 AND id_descripcion = 60 AND id_fecha = 20260712 AND valor IS NOT NULL
    GROUP BY id_nombre_identidad
)
SELECT (row_number() OVER largest)::INTEGER AS place, id_nombre_identidad, nombre_entidad,
       portfolio, portfolio::DOUBLE / market AS market_share,
       (sum(portfolio) OVER largest)::DOUBLE / market AS cumulative_share
FROM banks JOIN dim_institution USING (id_nombre_identidad)
WINDOW largest AS (ORDER BY portfolio DESC, id_nombre_identidad)
QUALIFY place <= 5
