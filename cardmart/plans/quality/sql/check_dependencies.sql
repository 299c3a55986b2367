WITH pairs(determinant, dependent) AS (VALUES
    ('descripcion', 'subcuenta'), ('subcuenta', 'descripcion'), ('cod_uca', 'nombre_uca'),
    ('nombre_uca', 'cod_uca'), ('nombreentidad', 'tipoentidad'), ('codigoentidad', 'nombreentidad')
), spread(determinant, given, dependents) AS (
    SELECT 'descripcion', descripcion, count(DISTINCT subcuenta) FROM card_raw GROUP BY 2
    UNION ALL SELECT 'subcuenta', subcuenta, count(DISTINCT descripcion) FROM card_raw GROUP BY 2
    UNION ALL SELECT 'cod_uca', cod_uca, count(DISTINCT nombre_uca) FROM card_raw GROUP BY 2
    UNION ALL SELECT 'nombre_uca', nombre_uca, count(DISTINCT cod_uca) FROM card_raw GROUP BY 2
    UNION ALL SELECT 'nombreentidad', nombreentidad, count(DISTINCT tipoentidad)
              FROM card_raw GROUP BY 2
    UNION ALL SELECT 'codigoentidad', codigoentidad, count(DISTINCT nombreentidad)
              FROM card_raw GROUP BY 2
)
SELECT determinant, dependent, count(given) AS determinant_values,
       count(*) FILTER (dependents > 1) AS violating_values,
       coalesce(max(dependents), 0) AS most_dependents, violating_values = 0 AS holds
FROM pairs LEFT JOIN (FROM spread WHERE given IS NOT NULL AND dependents > 0) USING (determinant)
GROUP BY 1, 2
