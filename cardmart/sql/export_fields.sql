-- Every export line with whether it is well `shaped`, and its fields `f` as text.
SELECT file_name, line_id, line_text,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') AS shaped,
       [nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
FROM card_export_lines
