WITH cells AS ({{raw_cells}}), rules AS (
    SELECT column_name, 'not_null' AS rule_name, NULL AS longest FROM (DESCRIBE card_raw)
    UNION ALL
    VALUES ('nombreentidad', 'max_length', 100), ('nombre_uca', 'max_length', 50),
           ('descripcion', 'max_length', 255)
)
SELECT column_name, rule_name,
       count(cells.column_name) FILTER (
           CASE rule_name WHEN 'not_null' THEN value IS NULL ELSE length(value) > longest END
       ) AS violations,
       count(cells.column_name) AS checked_rows
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY 1, 2
