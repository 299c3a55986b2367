WITH frequencies AS (SELECT *, count(*) AS n FROM ({{raw_cells}}) GROUP BY ALL)
SELECT column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE card_raw) LEFT JOIN frequencies USING (column_name)
GROUP BY 1
