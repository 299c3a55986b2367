-- Every value of the raw table as text, under the name of its column.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR AS "\0" FROM card_raw)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{raw_order}}))
